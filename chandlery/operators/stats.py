"""Distribution statistics: exact percentiles, descriptive summaries and outlier fences.

Exact percentiles need each value's rank inside its group. A per-group
buffer of all values (Spark's ``percentile``) puts a whole group in one task,
so a channel holding half of all orders would sit in one executor. Here the
values are range-sorted across all tasks instead (range partitioning splits a
hot group over many partitions), each partition's count per group gives rank
offsets, and only the rows at the wanted ranks are kept. The sorted data is
materialised once (reliable checkpoint) so both passes see the same
partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def materialize(df: DataFrame) -> DataFrame:
    """Pin a DataFrame's partitions: a reliable checkpoint in the session's checkpoint folder.

    Without a configured checkpoint folder the data is persisted to memory and
    disk instead (lost blocks are recomputed from the deterministic lineage).
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    pinned = df.persist(StorageLevel.MEMORY_AND_DISK)
    pinned.count()
    return pinned


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                      probs: dict[str, float]) -> DataFrame:
    """Exact percentiles per group, interpolated linearly at position p * (n - 1).

    Returns one row per group with one DOUBLE column per entry of ``probs``
    (name -> fraction) and ``_n``, the number of non-null values.
    """
    vals = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    ordered = (vals.orderBy(*group_cols, "_v")
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = materialize(ordered)
    parts = (ordered.groupBy("_pid", *group_cols)
             .agg(F.count("*").alias("_cnt"), F.min("_mid").alias("_first")))
    by_group = Window.partitionBy(*group_cols)
    parts = (parts.withColumn("_before", F.coalesce(
                F.sum("_cnt").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0)))
             .withColumn("_n", F.sum("_cnt").over(by_group)))
    ranked = (ordered.join(parts, ["_pid", *group_cols])
              .withColumn("_rank", F.col("_before") + F.col("_mid") - F.col("_first")))
    wanted = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        ranked = (ranked.withColumn(f"_pos_{name}", pos)
                  .withColumn(f"_lo_{name}", F.floor(pos))
                  .withColumn(f"_hi_{name}", F.ceil(pos)))
        wanted += [F.col(f"_lo_{name}"), F.col(f"_hi_{name}")]
    picked = ranked.where(F.array_contains(F.array(*wanted), F.col("_rank")))
    aggs: list[Column] = [F.first("_n").alias("_n")]
    for name in probs:
        aggs += [F.first(f"_pos_{name}").alias(f"_pos_{name}"), F.first(f"_lo_{name}").alias(f"_lo_{name}"),
                 F.max(F.when(F.col("_rank") == F.col(f"_lo_{name}"), F.col("_v"))).alias(f"_vlo_{name}"),
                 F.max(F.when(F.col("_rank") == F.col(f"_hi_{name}"), F.col("_v"))).alias(f"_vhi_{name}")]
    out = picked.groupBy(*group_cols).agg(*aggs)
    return out.select(*group_cols, "_n", *[
        (F.col(f"_vlo_{n}") + (F.col(f"_pos_{n}") - F.col(f"_lo_{n}")) * (F.col(f"_vhi_{n}") - F.col(f"_vlo_{n}")))
        .alias(n) for n in probs])


def order_value_statistics(orders: DataFrame, channel_col: str = "channel") -> DataFrame:
    """Mean, sample deviation, median, p95, p99, min and max of order totals per channel and overall.

    The overall row is the same computation with the channel set to ``all``;
    both levels go through one union so the sort and the moments share scans.
    """
    by_channel = orders.select(F.col(channel_col).alias("channel"), "total")
    both = by_channel.unionByName(orders.select(F.lit("all").alias("channel"), "total"))
    moments = both.groupBy("channel").agg(
        F.count("total").alias("orders"), F.avg(F.col("total").cast("double")).alias("mean_total"),
        F.stddev_samp(F.col("total").cast("double")).alias("stddev_total"),
        F.min("total").cast("double").alias("min_total"), F.max("total").cast("double").alias("max_total"))
    pct = exact_percentiles(both, ["channel"], "total",
                            {"median_total": 0.5, "p95_total": 0.95, "p99_total": 0.99})
    return (moments.join(pct.drop("_n"), "channel", "left")
            .select("channel", "orders", "mean_total", "stddev_total", "median_total", "p95_total",
                    "p99_total", "min_total", "max_total"))


def order_value_distribution(orders: DataFrame) -> DataFrame:
    """Number of orders and exact percentiles of their totals per ``month`` and ``channel``."""
    figures = {"min_total": 0.0, "p25_total": 0.25, "median_total": 0.5, "p75_total": 0.75, "p95_total": 0.95, "p99_total": 0.99,
               "max_total": 1.0}
    return exact_percentiles(orders, ["month", "channel"], "total", figures).withColumnRenamed("_n", "orders")


def iqr_outliers(orders: DataFrame, k: float = 1.5) -> DataFrame:
    """Orders whose total lies outside q1 - k*IQR .. q3 + k*IQR of all totals."""
    q = exact_percentiles(orders.withColumn("_all", F.lit(1)), ["_all"], "total", {"q1": 0.25, "q3": 0.75})
    fences = q.select((F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
                      (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("upper_fence"))
    lower = fences.select("lower_fence").scalar()
    upper = fences.select("upper_fence").scalar()
    t = F.col("total").cast("double")
    return (orders.where((t < lower) | (t > upper))
            .select(F.col("id").alias("order_id"), "channel", "total",
                    lower.alias("lower_fence"), upper.alias("upper_fence")))
