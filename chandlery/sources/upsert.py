"""Persistent tables kept current by batches, of which a commit rewrites only the parts that it touches.

A table is cut into parts, by default by a hash of its key. A commit writes the new rows of the touched parts into one
folder, sorted by part, and then a marker that says in which folders every part lies and which batches it holds.
Files of earlier commits stay as they are; readers skip the rows of parts that have moved on. They follow the newest
marker, so a stop before it leaves the previous state current. Re-applying rows that are already there changes
nothing, because the newest version of a key wins.

Upserts only add the versions of their batch to the parts, and readers take the newest version of each key, so a small
batch costs little however large the table is. After many such additions the table is written anew.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chandlery.operators.versions import latest_per_key
from chandlery.sources.publish import new_version

_MARKER = "version string, batches array<string>, last_batch string, schema string, held array<struct<part: int, folder: string, of: int, newer: boolean>>"


class PartTable:
    """Table at ``root/name``; ``part`` gives the part of a row as an integer, by default one of ``parts`` by ``keys``.

    The number of parts may change between commits only if the table is written anew, so choose it for the size
    that the table will reach.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, keys: list[str], parts: int = 16, part: Column | None = None):
        self.spark, self.folder, self.keys = spark, f"{root.rstrip('/')}/{name}", keys
        self.part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int") if part is None else part

    def _markers(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_MARKER).json(f"{self.folder}/_commits/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _newest(self) -> Row | None:
        markers = self._markers()
        return None if markers is None else markers.orderBy(F.desc("version")).first()

    def current(self, parts: set[int] | None = None) -> DataFrame | None:
        """The table, or only some of its parts; None before the first commit."""
        marker = self._newest()
        if marker is None:
            return None
        schema, live = StructType.fromJson(json.loads(marker["schema"])), defaultdict(list)
        held = [h for h in marker["held"] if parts is None or h["part"] in parts]
        for part, folder, of, _ in held:
            live[folder, of].append(part)
        whole = [f"{self.folder}/{folder}" for (folder, of), own in live.items() if len(own) == of]
        reader = self.spark.read.schema(schema.add("_part", "integer"))
        frames = [reader.parquet(*whole)] if whole else []
        frames += [reader.parquet(f"{self.folder}/{folder}").where(F.col("_part").isin(own))
                   for (folder, of), own in live.items() if len(own) < of]
        rows = reduce(DataFrame.unionByName, frames or [self.spark.createDataFrame([], schema)]).drop("_part")
        return self.latest(rows) if any(h["newer"] for h in held) else rows

    def latest(self, rows: DataFrame) -> DataFrame:
        """The rows that count where folders added later may hold newer versions of a key."""
        return rows

    def progress(self) -> str | None:
        """The greatest recorded batch, or None before the first commit."""
        marker = self._newest()
        return marker["last_batch"] if marker else None

    def batches(self) -> set[str]:
        """Every batch that a commit recorded."""
        markers = self._markers()
        return set() if markers is None else {r[0] for r in markers.select(F.explode("batches")).distinct().collect()}

    def _stored(self, rows: DataFrame, folder: str) -> tuple[DataFrame, set[int]]:
        """Write rows sorted by part; returns them read back, and the parts."""
        rows = rows.withColumn("_part", self.part)
        rows.hint("rebalance", F.col("_part")).sortWithinPartitions("_part").write.mode("errorifexists").parquet(folder)
        back = self.spark.read.schema(rows.schema).parquet(folder)
        return back.drop("_part"), {r[0] for r in back.select("_part").distinct().collect()}

    def apply(self, rows: DataFrame, batches: list[str], change: Callable[[DataFrame | None, DataFrame], DataFrame],
              append: bool = False) -> DataFrame:
        """Commit ``change(stored, rows)`` as the new content of all parts that ``rows`` touch; returns the table.

        ``stored`` are the present rows of these parts, None before the first commit. With ``append`` the result is
        added to them instead.
        """
        version, marker, touched = new_version(), self._newest(), set()
        if marker:
            rows, touched = self._stored(rows, f"{self.folder}/{version}/batch")
        state = change(self.current(touched) if marker else None, rows)
        return self._commit(state, version, marker, batches, set() if append else touched)

    def _commit(self, state: DataFrame, version: str, marker: Row | None, batches: list[str], replaced: set[int],
                newer: bool = False) -> DataFrame:
        """Write ``state`` in place of the parts ``replaced`` and beside all others; ``newer`` if it may hold known keys."""
        _, written = self._stored(state, f"{self.folder}/{version}/table")
        held = [tuple(h) for h in (marker["held"] if marker else []) if h["part"] not in replaced]
        held += [(part, f"{version}/table", len(written), newer) for part in sorted(written)]
        last = max([*batches, *filter(None, [marker and marker["last_batch"]])])
        self.spark.createDataFrame([(version, batches, last, state.schema.json(), held)], _MARKER).coalesce(1).write.mode(
            "errorifexists").json(f"{self.folder}/_commits/{version}")
        return self.current()


class UpsertTable(PartTable):
    """Table whose rows are upserted by ``key``, keeping the greatest ``version_col``.

    The upsert that finds a part with ``additions`` folders of newer versions writes the whole table anew.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, key: str = "id", version_col: str = "updated_at", parts: int = 16,
                 additions: int = 16):
        super().__init__(spark, root, name, [key], parts)
        self.key, self.version_col, self.additions = key, version_col, additions

    def latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.key, self.version_col)

    def upsert(self, rows: DataFrame, *batches: str) -> DataFrame:
        """Apply ``rows`` and record their ``batches`` (sortable markers); returns the new state.

        The newest version of a key wins, so batches may come late, out of order or twice.
        """
        marker = self._newest()
        if marker is None:
            return self._commit(self.latest(rows), new_version(), None, list(batches), set())
        stored = StructType.fromJson(json.loads(marker["schema"]))
        rows = rows.select(*stored.names)
        additions = Counter(h["part"] for h in marker["held"] if h["newer"])
        if max(additions.values(), default=0) < self.additions and [f.dataType for f in rows.schema] == [f.dataType for f in stored]:
            return self._commit(self.latest(rows), new_version(), marker, list(batches), set(), newer=True)
        whole = self.latest(self.current().unionByName(rows))
        return self._commit(whole, new_version(), marker, list(batches), {h["part"] for h in marker["held"]})

    def append(self, rows: DataFrame, batch: str) -> DataFrame:
        """Add the rows whose key is new, one per key, in files of their own; a recorded batch is skipped."""
        if batch in self.batches():
            return self.current()

        def unknown(stored: DataFrame | None, new: DataFrame) -> DataFrame:
            fresh = new.dropDuplicates([self.key])
            return fresh if stored is None else fresh.join(stored.select(self.key), self.key, "left_anti").select(*stored.columns)

        return self.apply(rows, [batch], unknown, append=True)


class MergeTable(PartTable):
    """Table keyed by ``keys`` whose rows are replaced by newer aggregates of the same key."""

    def merge(self, rows: DataFrame, batch: str, combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
        """Replace (or, with ``combine``, fold into) the stored rows of the keys in ``rows``; a batch is applied once, in order."""
        last = self.progress()
        if last is not None and batch <= last:
            return

        def replaced(stored: DataFrame | None, new: DataFrame) -> DataFrame:
            if combine is not None:
                return combine(new.limit(0) if stored is None else stored, new)
            return new if stored is None else stored.join(new.select(*self.keys), self.keys, "left_anti").unionByName(new)

        self.apply(rows, [batch], replaced)


def batch_marker(n: int) -> str:
    """Sortable marker of a numbered micro-batch."""
    return f"{n:012d}"
