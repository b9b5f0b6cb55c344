"""Stock positions and checks from the signed movement ledger.

The running balance is a prefix sum per (variant, location) in event-time
order. A single hot pair could hold a large share of the ledger, so the sum is
split: movements are bucketed by day, each bucket's total is computed with a
partial aggregation, the bucket offsets are a prefix sum over at most one row
per day of the pair, and the running sum inside a bucket only ever sees that
day's movements. No task holds more than one pair-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PAIR = ["product_variant_id", "location_id"]


def stock_on_hand(movements: DataFrame, as_of: str | None = None) -> DataFrame:
    """On-hand quantity, movement count and last movement per variant and location."""
    m = movements if as_of is None else movements.where(
        F.col("occurred_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return (m.groupBy(*_PAIR)
            .agg(F.sum("quantity").cast("decimal(38,4)").alias("on_hand"), F.count("*").alias("movements"),
                 F.max("occurred_at").alias("last_movement_at")))


def stock_running_balance(movements: DataFrame) -> DataFrame:
    """The balance after every movement, per variant and location, ordered by occurred_at then id."""
    m = movements.select(F.col("id").alias("movement_id"), *_PAIR, "occurred_at", "movement_type",
                         "quantity", F.to_date("occurred_at").alias("_day"))
    day_tot = m.groupBy(*_PAIR, "_day").agg(F.sum("quantity").alias("_day_sum"))
    before = Window.partitionBy(*_PAIR).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = day_tot.select(*_PAIR, "_day",
                             F.coalesce(F.sum("_day_sum").over(before), F.lit(0)).alias("_offset"))
    within = (Window.partitionBy(*_PAIR, "_day").orderBy("occurred_at", "movement_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (m.withColumn("_run", F.sum("quantity").over(within))
            .join(offsets, [*_PAIR, "_day"])
            .select("movement_id", *_PAIR, "occurred_at", "movement_type", "quantity",
                    (F.col("_offset") + F.col("_run")).cast("decimal(38,4)").alias("balance")))


def negative_stock_events(balances: DataFrame, variants: DataFrame) -> DataFrame:
    """Variant-location pairs whose running balance went below zero."""
    neg = balances.where(F.col("balance") < 0)
    per = (neg.groupBy(*_PAIR)
           .agg(F.min(F.struct("occurred_at", "movement_id")).alias("_first"),
                F.min("balance").alias("min_balance"), F.count("*").alias("negative_movements")))
    skus = variants.select(F.col("id").alias("product_variant_id"), "sku")
    return (per.join(skus, "product_variant_id", "left")
            .select(*_PAIR, F.col("_first.occurred_at").alias("first_negative_at"),
                    F.col("_first.movement_id").alias("first_negative_movement_id"),
                    F.col("min_balance").cast("decimal(38,4)"), "negative_movements", "sku"))


def stock_sales_reconciliation(movements: DataFrame, lines: DataFrame) -> DataFrame:
    """Sale movements whose cited order line is missing or disagrees in variant or quantity."""
    sales = movements.where((F.col("movement_type") == "sale") & (F.col("reference_table") == "order_items"))
    ln = lines.select(F.col("id").alias("reference_id"), F.col("product_variant_id").alias("_lv"),
                      F.col("quantity").alias("_lq"))
    j = sales.join(ln, "reference_id", "left")
    issue = (F.when(F.col("reference_id").isNull() | F.col("_lv").isNull(), "missing_line")
             .when(F.col("_lv") != F.col("product_variant_id"), "variant_mismatch")
             .when(F.col("quantity") != -F.col("_lq").cast("decimal(18,4)"), "quantity_mismatch"))
    return (j.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select(F.col("id").alias("movement_id"), "reference_id", "issue",
                    F.col("quantity").alias("movement_quantity")))


def stock_cover_days(movements: DataFrame, as_of: str = "2026-07-01 00:00:00", days: int = 90) -> DataFrame:
    """Days of stock left per variant and location at the sales rate of the last ``days`` days."""
    ts = F.lit(as_of).cast("timestamp_ntz")
    start = ts - F.make_interval(days=F.lit(days))
    m = movements.where(F.col("occurred_at") < ts)
    recent_sale = (F.col("movement_type") == "sale") & (F.col("occurred_at") >= start)
    per = (m.groupBy(*_PAIR)
           .agg(F.sum("quantity").cast("decimal(38,4)").alias("on_hand"),
                F.coalesce(F.sum(F.when(recent_sale, F.col("quantity"))), F.lit(0)).alias("_sold")))
    rate = (F.lit(0) - F.col("_sold")).cast("double") / F.lit(float(days))
    return (per.withColumn("daily_rate", rate)
            .select(*_PAIR, "on_hand", "daily_rate",
                    F.when(F.col("daily_rate") == 0, None)
                    .when(F.col("on_hand") <= 0, 0.0)
                    .otherwise(F.col("on_hand").cast("double") / F.col("daily_rate")).alias("cover_days")))


def stock_valuation(levels: DataFrame, movements: DataFrame, variants: DataFrame, products: DataFrame, categories: DataFrame,
                    locations: DataFrame) -> DataFrame:
    """Stock on hand at current cost price per location and category.

    ``levels`` are counted quantities (``product_variant_id``, ``location_id``, ``quantity``, ``counted_at`` and
    ``export_id``); per variant and location the latest count opens the balance, ties to the greater
    ``export_id``, and later movements are added to it. Without a count all movements add up from zero.
    Stock of variants, products or categories that don't exist is left out.
    """
    pair = ["product_variant_id", "location_id"]
    opening = (levels.dropna(subset=[*pair, "quantity", "counted_at"]).groupBy(*pair)
               .agg(F.max(F.struct("counted_at", "export_id", "quantity")).alias("last"))
               .select(*pair, "last.counted_at", "last.quantity"))
    later = F.col("counted_at").isNull() | (F.col("occurred_at") > F.col("counted_at"))
    moved = (movements.select(*pair, F.col("quantity").alias("moved"), "occurred_at")
             .join(opening.select(*pair, "counted_at"), pair, "left")
             .groupBy(*pair).agg(F.sum(F.when(later, F.col("moved"))).alias("moved")))
    zero = F.lit(0).cast("decimal(19,4)")
    held = opening.join(moved, pair, "full").select(*pair, F.col("counted_at").isNull().alias("uncounted"), (
        F.coalesce(F.col("quantity").cast("decimal(19,4)"), zero) + F.coalesce(F.col("moved").cast("decimal(19,4)"), zero))
        .cast("decimal(19,4)").alias("on_hand"))
    cost = variants.select(F.col("id").alias("product_variant_id"), "product_id", "cost_price")
    category = products.select(F.col("id").alias("product_id"), "category_id").join(
        categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")), "category_id")
    places = locations.select(F.col("id").alias("location_id"), F.col("name").alias("location_name"))
    return (held.join(cost.join(category, "product_id"), "product_variant_id").join(places, "location_id", "left")
            .groupBy("location_id", "location_name", "category_id", "category_name")
            .agg(F.count("*").alias("variants"), F.count_if("uncounted").alias("without_opening"),
                 F.sum("on_hand").cast("decimal(38,4)").alias("on_hand"),
                 F.sum(F.col("on_hand") * F.col("cost_price")).cast("decimal(38,8)").alias("stock_value")))
