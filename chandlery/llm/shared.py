"""Small helpers the text operators share: reading columns safely and cutting lineage."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.session import checkpoint_dir

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name inside the shared checkpoint folder, visible to every executor."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back.

    Later steps then reread the files instead of repeating the work, also after an executor is lost.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame, needed: Iterable[str], added: Iterable[str]) -> tuple[DataFrame, list[Column]]:
    """``df`` with all but the ``needed`` columns under names that no operator uses, and the way back.

    The second value selects the columns as they were, without those that the operator replaces (``added``).
    """
    held = [c for c in df.columns if c not in set(added)]
    names = {c: c if c in set(needed) else f"_held_{i}" for i, c in enumerate(held)}
    return (df.select(*[df[f"`{c}`"].alias(name) for c, name in names.items()]),
            [F.col(name).alias(c) for c, name in names.items()])


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where lambdas refer to it."""
    return F.transform(F.array(value), body)[0]


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ``BLANKS``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
