"""Streaming upserts, deduplicated landing and running aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions import code_value
from chandlery.functions.calendar import wall_hour
from chandlery.operators.versions import latest_per_key
from chandlery.plans.merges import order_changes
from chandlery.sources.publish import new_version, warehouse_dir
from chandlery.sources.tables import table_path
from chandlery.sources.upsert import MergeTable, UpsertTable, batch_marker


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """An exported table as a stream, with the schema declared from its stored footer."""
    schema = spark.read.parquet(table_path(base_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream may start from a folder or a pattern, not from a file; a pattern finds the table in either form.
    return reader.parquet(f"{table_path(base_dir, name)[:-1]}[t]")


def _folder(spark: SparkSession, job: str, root: str | None) -> str:
    """Folder of a streaming job: given, or a new one under the shared warehouse."""
    return root or f"{warehouse_dir(spark)}/streams/{job}/{new_version()}"


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def stream_orders_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Keep a current-orders table from the orders stream: each micro-batch upserts by id.

    Within a micro-batch rows are first reduced to the latest per id, then
    merged with the stored table keeping the greater ``updated_at``; arrival
    order, batch sizes and repeated delivery do not change the final table.
    """
    folder = _folder(spark, "orders_upsert", root)
    target = UpsertTable(spark, folder, "current_orders", "id", "updated_at")

    def apply(batch: DataFrame, batch_id: int) -> None:
        target.upsert(latest_per_key(batch, "id", "updated_at"), batch_marker(batch_id))

    _run(read_stream(spark, base_dir, "sale_orders").writeStream.foreachBatch(apply), f"{folder}/_checkpoint")
    return target.current()


def stream_payment_dedup(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Land the payment stream exactly once per payment id, dropping replayed notifications.

    The landed table itself is the deduplication index: each micro-batch keeps
    its first row per id and only ids not landed yet are appended, so no
    unbounded streaming state is kept and landed files stay as they are.
    """
    folder = _folder(spark, "payment_dedup", root)
    target = UpsertTable(spark, folder, "payments", "id", "updated_at")

    def apply(batch: DataFrame, batch_id: int) -> None:
        target.append(batch, batch_marker(batch_id))

    _run(read_stream(spark, base_dir, "payments").writeStream.foreachBatch(apply), f"{folder}/_checkpoint")
    return target.current()


def stream_stock_balance(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stock on hand per variant and location maintained from the movement stream.

    Movements are deduplicated by id in streaming state, then a streaming
    aggregation keeps one running row per variant and location (bounded by
    catalogue x locations); updated rows replace their stored versions.
    """
    folder = _folder(spark, "stock_balance", root)
    target = MergeTable(spark, folder, "stock_balance", ["product_variant_id", "location_id"])
    agg = (read_stream(spark, base_dir, "stock_movements").dropDuplicates(["id"])
           .groupBy("product_variant_id", "location_id")
           .agg(F.sum("quantity").cast("decimal(38,4)").alias("on_hand"), F.count("*").alias("movements"),
                F.max("occurred_at").alias("last_movement_at")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        target.merge(batch, batch_marker(batch_id))

    _run(agg.writeStream.outputMode("update").foreachBatch(apply), f"{folder}/_checkpoint")
    return target.current()


def hourly_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per placement hour and channel; a column ``sign`` of 1 or -1 adds or takes out an order."""
    sign = F.col("sign") if "sign" in orders.columns else F.lit(1)
    return (orders.groupBy(wall_hour("placed_at").alias("window_start"), code_value("channel").alias("channel"))
            .agg(F.sum(sign).alias("orders"), F.sum(F.col("total") * sign).cast("decimal(38,4)").alias("revenue")))


def stream_hourly_channel_revenue(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Hourly orders and revenue per channel by placement time, from the orders stream.

    Each micro-batch upserts current orders; an order version that replaces
    an earlier one retracts the earlier contribution and adds its own, so the
    hourly table always equals the aggregate over current orders, late-entered
    orders landing in their placement hour.
    """
    folder = _folder(spark, "hourly_channel_revenue", root)
    orders = UpsertTable(spark, folder, "current_orders", "id", "updated_at")
    hourly = MergeTable(spark, folder, "hourly", ["window_start", "channel"])

    def combine(old: DataFrame, delta: DataFrame) -> DataFrame:
        keys = ["window_start", "channel"]
        both = old.unionByName(delta).groupBy(*keys).agg(
            F.sum("orders").cast("bigint").alias("orders"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
        return both.where(F.col("orders") != 0)

    def apply(batch: DataFrame, batch_id: int) -> None:
        marker = batch_marker(batch_id)
        new = latest_per_key(batch, "id", "updated_at")
        done = hourly.progress()
        if done is not None and marker <= done:
            # The aggregate already holds this batch; only the order upsert may be missing.
            orders.upsert(new, marker)
            return
        hourly.merge(hourly_revenue(order_changes(orders.current(), new, ["placed_at", "channel", "total"])), marker, combine)
        orders.upsert(new, marker)

    _run(read_stream(spark, base_dir, "sale_orders").writeStream.foreachBatch(apply), f"{folder}/_checkpoint")
    return hourly.current()


def late_orders(orders: DataFrame, delay: str = "1 hour", groups: int = 64) -> DataFrame:
    """The orders of a stream that come in after their placement hour has closed.

    An hour is closed once the watermark, the latest placement time of earlier micro-batches less ``delay``,
    has reached its end. Each row is compared with the watermark as it passes; no state is kept, and ``groups``
    only spreads the rows over tasks. Each late order has ``window_end`` and the ``watermark`` it missed.
    """
    fields = ["id", "channel", "location_id", "placed_at", "created_at", "window_end"]
    event_time = F.col("placed_at").cast("timestamp")
    stream = (orders.withColumn("event_time", event_time).withWatermark("event_time", delay)
              .select("event_time", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("part"), "id", code_value("channel").alias("channel"),
                      "location_id", "placed_at", "created_at", (wall_hour("placed_at") + F.make_dt_interval(hours=F.lit(1))).alias("window_end"),
                      F.unix_millis(F.date_trunc("hour", event_time)).alias("hour_start")))

    def late(key, frames, state):
        watermark = state.getCurrentWatermarkMs()
        for frame in frames:
            missed = frame.loc[frame["hour_start"] + 3_600_000 <= watermark, fields]
            if len(missed):
                yield missed.assign(watermark_ms=watermark)

    schema = ("id long, channel string, location_id int, placed_at timestamp_ntz, created_at timestamp_ntz, window_end timestamp_ntz, "
              "watermark_ms long")
    found = stream.groupBy("part").applyInPandasWithState(late, schema, "unused int", "append", "NoTimeout")
    return found.select(*fields, F.timestamp_millis("watermark_ms").cast("timestamp_ntz").alias("watermark"))


def stream_late_order_alerts(spark: SparkSession, base_dir: str, delay: str = "1 hour", root: str | None = None,
                             max_files: int | None = 1) -> DataFrame:
    """Land an alert for every order that arrives too late for its hour; files arrive one by one, oldest first.

    If orders are delivered as several files at a time, run the job after each delivery with the same ``root`` and
    ``max_files=None``: all files that are new since the last run then count as arriving together.
    """
    folder = _folder(spark, "late_order_alerts", root)
    alerts = late_orders(read_stream(spark, base_dir, "sale_orders", max_files), delay)
    _run(alerts.writeStream.format("parquet").option("path", f"{folder}/alerts"), f"{folder}/_checkpoint")
    return spark.read.schema(alerts.schema).parquet(f"{folder}/alerts")
