"""Incremental maintenance of current tables from change exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions import code_value, month_start
from chandlery.operators.versions import latest_per_key
from chandlery.plans.context import Erp
from chandlery.sources.publish import new_version, warehouse_dir
from chandlery.sources.upsert import MergeTable, UpsertTable


def merge_daily_batches(source: DataFrame, target: UpsertTable, version_col: str = "updated_at",
                        max_commits: int = 4) -> DataFrame:
    """Apply the source's daily batches (by the date of ``version_col``) that the target lacks.

    A row is pending if the target has no version of its key or an older one, whatever its day. So late
    rows and days that arrive out of order are merged too, a stopped run goes on with what is missing,
    and a replayed day changes nothing. Pending days are applied in order in at most ``max_commits``
    commits, which record every day they hold; as the newest version of a key wins, the number of commits
    does not change the result.
    """
    day, held = F.to_date(version_col), target.current()
    pending = source
    if held is not None:
        known = held.select(target.key, F.col(version_col).alias("_known"))
        pending = source.join(known, target.key, "left").where(
            F.col("_known").isNull() | (F.col(version_col) > F.col("_known"))).select(*source.columns)
    days = [r[0] for r in pending.select(day.alias("d")).distinct().orderBy("d").collect()]
    step = max(1, -(-len(days) // max_commits))
    for i in range(0, len(days), step):
        merged = days[i:i + step]
        target.upsert(pending.where(day.between(F.lit(merged[0]), F.lit(merged[-1]))), *(d.isoformat() for d in merged))
    return target.current()


def order_changes(stored: DataFrame | None, batch: DataFrame, columns: list[str]) -> DataFrame:
    """What a batch changes in these ``columns`` of the current orders: versions that come in with ``sign`` 1, those they replace with -1."""
    columns = ["id", "updated_at", *columns]
    new = latest_per_key(batch.select(*columns), "id", "updated_at")
    if stored is None:
        return new.withColumn("sign", F.lit(1))
    known = stored.select(*columns).join(new.select("id"), "id", "left_semi")  # before versions are compared
    both = (known.select("id", F.struct(*columns).alias("old")).join(new.select("id", F.struct(*columns).alias("new")), "id", "right")
            .where(F.col("old").isNull() | (F.col("new.updated_at") > F.col("old.updated_at"))))
    signed = F.array(F.struct("new", F.lit(1)), F.struct(F.col("old").alias("new"), F.lit(-1)))
    return (both.select(F.inline(signed).alias("version", "sign")).where(F.col("version").isNotNull())
            .select("version.*", "sign"))


def daily_sales_upkeep(spark: SparkSession, base_dir: str, start: str = "2026-04-01", root: str | None = None) -> DataFrame:
    """Keep orders and revenue per day, location and status current, rewriting only the days that a batch touches.

    Versions from before ``start`` are the first batch, then each calendar month is one. A batch adds its new order
    versions to their days and takes out those they replace. The daily table is committed before the orders
    table; after a stop in between, only the orders of that batch are applied again. ``last_batch`` is
    the month of the last batch that touched the day, null for the first.
    """
    folder = root or f"{warehouse_dir(spark)}/merges/daily_sales/{new_version()}"
    keys = ["day", "location_id", "status"]
    orders = UpsertTable(spark, folder, "orders", "id", "updated_at")
    daily = MergeTable(spark, folder, "daily", keys, part=F.unix_date("day"))
    source = Erp(spark, base_dir).table("sale_orders")
    first = F.lit(start).cast("date")
    month = F.when(F.to_date("updated_at") >= first, month_start("updated_at"))
    months = sorted(r[0] for r in source.select(month.alias("m")).distinct().where("m is not null").collect())
    for at in [None, *months]:
        name, batch = at.isoformat() if at else "", source.where(month.eqNullSafe(F.lit(at).cast("date")))
        done = orders.progress()
        if done is not None and name <= done:
            continue

        def fold(old: DataFrame, new: DataFrame) -> DataFrame:
            return (old.drop("last_batch").unionByName(new.drop("last_batch")).groupBy(*keys)
                    .agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
                    .where(F.col("orders") != 0).withColumn("last_batch", F.lit(at).cast("date")))

        changes = order_changes(orders.current(), batch, ["placed_at", "location_id", "status", "total"])
        daily.merge(changes.groupBy(F.to_date("placed_at").alias("day"), "location_id", code_value("status").alias("status")).agg(
            F.sum("sign").alias("orders"), F.sum(F.col("total") * F.col("sign")).cast("decimal(38,4)").alias("revenue"))
            .withColumn("last_batch", F.lit(at).cast("date")), name, fold)
        orders.upsert(batch, name)
    return daily.current()


def orders_incremental_merge(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Keep a current-orders table by merging the daily order export batches by id.

    ``root`` names a persistent target; by default a new, empty one is
    created under the shared warehouse. Rerunning with the same ``root``
    merges what the target lacks.
    """
    folder = root or f"{warehouse_dir(spark)}/merges/orders/{new_version()}"
    target = UpsertTable(spark, folder, "orders", "id", "updated_at")
    return merge_daily_batches(Erp(spark, base_dir).table("sale_orders"), target)


def customer_current_snapshot(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge the customer change export into a persistent customer table by id."""
    folder = root or f"{warehouse_dir(spark)}/merges/customers/{new_version()}"
    target = UpsertTable(spark, folder, "customers", "id", "updated_at")
    accounts = Erp(spark, base_dir).table("customer_accounts")
    return merge_daily_batches(accounts, target)
