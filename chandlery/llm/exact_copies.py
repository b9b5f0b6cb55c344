"""Exact copies: sorted runs of text digests, merged along a tree of exchanges between partitions.

Every partition sorts the digests of its texts into a run, equal ones merged into one entry with their
count and the row to keep. The runs then trade places in rounds. In each round a partition deals its run
to a few partners and merges what they send, so that after the last round all entries of a digest are at
one place. However many copies a text has, a task meets at most one entry of it from each partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.shared import settle
from chandlery.sources import read_table

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PARTNERS, ROUNDS = 16, 3  # 16 ** 3 = 4096 places


def text_digest(text: Column, any_case: bool = True) -> Column:
    """SHA-256 of a text in UTF-8, null as empty; with ``any_case``, A-Z count as a-z."""
    text = F.coalesce(text, F.lit(""))
    return F.unhex(F.sha2(F.translate(text, CAPITALS, CAPITALS.lower()) if any_case else text, 256))


def merge_runs(runs: DataFrame, best) -> DataFrame:
    """One entry per digest from ``place``, ``key``, ``digest``, ``keep`` and ``n``.

    ``key`` is a short hash that orders the runs and leads to the final place; entries are merged only
    if their whole digests agree too. ``best`` picks the row to keep, the smallest or the largest. As that is a
    struct, Spark merges by sorting, so memory does not grow with the run.
    """
    for level in range(ROUNDS):
        unit = PARTNERS ** level
        digit = [F.floor(p / unit) % PARTNERS for p in (F.pmod("key", F.lit(PARTNERS ** ROUNDS)), F.col("place"))]
        runs = (runs.withColumn("place", F.col("place") + (digit[0] - digit[1]) * unit).groupBy("place", "key", "digest")
                .agg(best("keep").alias("keep"), F.sum("n").alias("n")))
    return runs


def group_copies(rows: DataFrame, id_column: str = "doc_id", digest_column: str = "digest", keep_largest: bool = False) -> DataFrame:
    """Every row of ``rows`` with the group of rows that share its digest.

    Added are ``keep_id`` (the smallest id of the group, or the largest), ``group_size`` and ``kept``, true
    for one row of each group. If that id occurs in several of its rows, one of them is kept. A null id is
    kept only if its group has no other, and input columns with an added name are replaced.

    Groups with over a thousandth of all rows, of which there can't be a thousand, are broadcast to
    their rows; so no task of the join receives more than that for one digest.
    """
    added = {"keep_id", "group_size", "kept"}
    missing = F.col(f"`{id_column}`").isNull()
    rows = settle(rows.select(
        F.struct(*[f"`{c}`" for c in rows.columns if c not in added]).alias("row"), F.col(f"`{digest_column}`").alias("digest"),
        F.xxhash64(F.col(f"`{digest_column}`")).alias("key"), F.spark_partition_id().alias("part"),
        F.struct((~missing if keep_largest else missing).alias("rank"), F.col(f"`{id_column}`").alias("id"),
                 F.monotonically_increasing_id().alias("at")).alias("keep")), "digests")
    runs = rows.select((F.col("part") % PARTNERS ** ROUNDS).cast("long").alias("place"), "key", "digest", "keep", F.lit(1).alias("n"))
    groups = settle(merge_runs(runs, F.max if keep_largest else F.min)
                    .select("key", "digest", F.col("keep").alias("best"), F.col("n").alias("group_size")), "copies")
    total = groups.agg(F.sum("group_size")).scalar()
    large = F.broadcast(groups.where(F.col("group_size") * 1000 > total))
    both = ["key", "digest"]
    joined = rows.join(large, both).unionByName(rows.join(large.select(*both), both, "left_anti").join(groups, both))
    return joined.select("row.*", F.col("best.id").alias("keep_id"), "group_size",
                         (F.col("keep.at") == F.col("best.at")).alias("kept"))


def find_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep_largest: bool = False,
                any_case: bool = True) -> DataFrame:
    """Which documents have equal texts, and which one of them stays; one row per document.

    Texts are compared whole, null as empty; ``any_case`` ignores the case of A-Z. Returned are the id,
    ``digest`` (SHA-256 of the compared text) and the columns of ``group_copies``. An empty table gives no rows.
    """
    digests = documents.select(f"`{id_column}`", text_digest(F.col(f"`{text_column}`"), any_case).alias("digest"))
    return group_copies(digests, id_column, keep_largest=keep_largest)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts; the one with the largest id stays."""
    found = find_copies(read_table(spark, folder, "documents"), keep_largest=True)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
