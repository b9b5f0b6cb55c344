"""Mixing sources to target weights along a curriculum.

Every source has a schedule: its weight in each of several equally long phases of training. The
integral of the schedule is the source's share of all words; the inverse of the running integral
turns "so many words of this source so far" into a position in training, from 0 to 1. Sorting all
document copies by position then yields the training order.

Running word counts are made per block of a source (documents fall into blocks by a hash of their
id) and carried on by the sums of the blocks before, so no source is ever sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.llm.shared import set_aside, settle, word_count
from chandlery.sources import read_table

# Weights over four phases, repeating over the sources in name order. Their means are 5, 2 and 1:
# the largest sources fade as training goes on, the smallest ones grow.
SCHEDULES = ([6.5, 5.5, 4.5, 3.5], [2.0, 2.0, 2.0, 2.0], [0.4, 0.8, 1.2, 1.6])
TRAINING_ORDER = ("training_position", "doc_id")  # sorts what ``write_in_training_order`` returns


def source_targets(sizes: DataFrame, share: float = 1.5, most_repeats: float = 2.0,
                   schedules=SCHEDULES) -> DataFrame:
    """One row per source: its size, schedule and target in words.

    Together the targets make ``share`` times all words, split by the schedules' means. No target
    exceeds ``most_repeats`` times its source; what is above goes to the others by weight. The level
    at which the shares settle is found from running sums over the sources, ordered by the level at
    which each one is full. Only these sums, a row per source, pass through one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*[F.array(*[F.lit(float(w)) for w in s]) for s in schedules])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("schedule", F.get(table, (F.row_number().over(by_name) - 1) % len(schedules)))
               .withColumn("weight", F.aggregate("schedule", F.lit(0.0), lambda a, w: a + w) / F.size("schedule"))
               .withColumn("full_at", most_repeats * F.col("source_size") / F.col("weight")))
    everything = Window.partitionBy()
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    cap = most_repeats * F.col("source_size")
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(filled), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))))
    open_level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return (sources.withColumn("level", level).withColumn("level", open_level)
            .select("source", "source_size", "schedule",
                    F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)).alias("target")))


def position_of(demand: Column, schedule: Column) -> Column:
    """The moment, from 0 to 1, by which a share ``demand`` of the schedule's integral is used up."""
    total = F.aggregate(schedule, F.lit(0.0), lambda a, w: a + w)
    start = F.struct((demand * total).alias("left"), F.lit(0.0).alias("at"))

    def spend(state: Column, weight: Column) -> Column:
        used = F.least(state["left"], weight)
        return F.struct((state["left"] - used).alias("left"),
                        (state["at"] + F.when(weight > 0, F.when(state["left"] > 0, used / weight).otherwise(0.0))
                         .otherwise(F.when(state["left"] > 0, 1.0).otherwise(0.0))).alias("at"))

    return F.aggregate(schedule, start, spend, lambda s: F.least(s["at"] / F.size(schedule), F.lit(1.0)))


def mix_sources(documents: DataFrame, share: float = 1.5, most_repeats: int = 2, schedules=SCHEDULES,
                blocks: int = 1024, seed: int = 7) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``positions`` to every document.

    ``documents`` needs ``doc_id``, ``source`` and ``text``; other columns pass through, but for
    those named like an added one. The documents of a source are laid end to end in an order drawn
    from ``seed``, again and again, until the source's target is reached: ``taken`` counts the words
    used (the last copy counts up to the target only), ``positions`` holds the place in training of
    every whole copy to write. A copy is written if at least half of it is wanted.

    A null source is a source of its own, last in name order. Null and empty texts have size 0 and
    no positions. Repeated rows count each time. An empty table gives an empty result.
    """
    rows, held = set_aside(documents, ("doc_id", "source", "text"), ("size", "source_size", "target", "taken", "positions"))
    keyed = (rows.withColumn("size", word_count(F.col("text")))
             .withColumn("_order", F.xxhash64("doc_id", F.lit(seed)))
             .withColumn("_block", F.pmod("_order", F.lit(blocks)).cast("int")))
    sums = settle(keyed.groupBy("source", "_block").agg(F.sum("size").alias("size")), "source-sizes")
    before = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_before", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("size")
    targets = source_targets(sums, share, most_repeats, schedules).withColumnRenamed("source", "_source")
    plan = (starts.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumnsRenamed({"source": "_source", "_block": "_of"}))

    inside = (Window.partitionBy("source", "_block").orderBy("_order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    laid = keyed.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = laid.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_of")))
    start = F.col("_before") + F.col("_inside")
    copies = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda k: start + k * F.col("source_size"))
    wanted = F.round("target").cast("long")
    taken = F.aggregate(copies, F.lit(0).cast("long"), lambda a, at: a + F.greatest(
        F.lit(0).cast("long"), F.least(F.col("size"), wanted - at)))
    written = F.filter(copies, lambda at: (F.col("size") > 0) & (at + F.col("size") / 2 <= F.col("target")))
    positions = F.transform(written, lambda at: position_of(at / F.col("target"), F.col("schedule")))
    return (joined.withColumns({"taken": taken, "positions": positions})
            .select(*held, "size", "source_size", "target", "taken", "positions"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, ordered by its first place in training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(documents)
    return (mixed.select("doc_id", "source", "size", "source_size", "target", "taken",
                         F.get("positions", F.lit(0)).alias("position"), F.size("positions").alias("copies"))
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))


def write_in_training_order(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The mixed documents, each as often as the mix wants it, sorted by place in training.

    The place stays in the column ``training_position``, so that later steps can keep the order. Documents
    without words have no place in training and are left out.
    """
    rows = documents.drop("training_position").select(F.struct("*").alias("_row"), "doc_id", "source", "text")
    return (mix_sources(rows).select("_row", "doc_id", F.explode("positions").alias("training_position"))
            .orderBy(*TRAINING_ORDER).select("_row.*", "training_position"))
