"""Versioned, all-or-nothing publishing of job outputs as Parquet tables.

Every run writes its tables into a new version folder and, only after all of
them are written, a commit marker naming the version. Readers open the newest
committed version, so a run that stops halfway publishes nothing and leaves
the previous tables readable; a rerun starts in a new folder. Nothing is ever
overwritten or deleted in place, which keeps the scheme safe on object stores
and under executor loss (a lost task is simply retried by Spark).

The root folder is ``spark.chandlery.warehouse`` when set, otherwise a
``chandlery`` folder inside the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.session import checkpoint_dir


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for published tables, read from the session's settings."""
    configured = spark.conf.get("spark.chandlery.warehouse", None)
    if configured:
        return configured.rstrip("/")
    return f"{spark.sparkContext.getConf().get('spark.checkpoint.dir', checkpoint_dir(spark)).rstrip('/')}/chandlery"


def new_version() -> str:
    """A version name that sorts by creation time and is unique across runs."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _commit(spark: SparkSession, group_dir: str, version: str, tables: list[str]) -> None:
    marker = spark.createDataFrame([(version, tables)], "version string, tables array<string>")
    marker.coalesce(1).write.mode("errorifexists").json(f"{group_dir}/_commits/{version}")


def latest_version(spark: SparkSession, group_dir: str) -> str | None:
    """Newest committed version of a publication group, or None."""
    try:
        commits = spark.read.schema("version string, tables array<string>").json(
            f"{group_dir}/_commits/*")
        row = commits.agg(F.max("version").alias("v")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row["v"] if row else None


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], group: str, root: str | None = None,
                   rows: dict[str, int] | None = None) -> str:
    """Write every table of ``tables`` into one new version of ``group``, then commit it.

    Returns the committed version. If any write fails the commit is never made
    and readers keep seeing the previous version. The same holds if a written
    table has another number of rows than ``rows`` says.
    """
    group_dir = f"{(root or warehouse_dir(spark)).rstrip('/')}/{group}"
    version = new_version()

    def write(name: str) -> None:
        path = f"{group_dir}/{version}/{name}"
        tables[name].write.mode("errorifexists").parquet(path)
        if rows and name in rows:
            written = spark.read.schema(tables[name].schema).parquet(path).count()
            if written != rows[name]:
                raise RuntimeError(f"{group}: {written} of {rows[name]} rows of {name} were written, nothing is published")

    with ThreadPoolExecutor(4) as pool:  # small tables leave most of a cluster idle
        list(pool.map(write, tables))
    _commit(spark, group_dir, version, sorted(tables))
    return version


def read_published(spark: SparkSession, group: str, name: str, root: str | None = None,
                   version: str | None = None) -> DataFrame | None:
    """Read table ``name`` of the newest (or given) committed version of ``group``."""
    group_dir = f"{(root or warehouse_dir(spark)).rstrip('/')}/{group}"
    version = version or latest_version(spark, group_dir)
    if version is None:
        return None
    return spark.read.parquet(f"{group_dir}/{version}/{name}")


def write_output(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Publish one result table and return it read back from storage.

    Reading back cuts the lineage, so callers that reuse the result do not
    recompute the job.
    """
    spark = df.sparkSession
    publish_tables(spark, {name: df}, name, root)
    return read_published(spark, name, name, root)
