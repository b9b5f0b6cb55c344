"""Returns and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import code_value, month_start, strip_ws


def returns_rate_by_category(sold: DataFrame, returns: DataFrame) -> DataFrame:
    """Units returned against units sold per category; rejected returns do not count."""
    kept = (returns.where(code_value("status") != "rejected")
            .select(F.col("order_item_id").alias("line_id"), "return_id", F.col("quantity").alias("rq")))
    line_cat = sold.select("line_id", "category_id")
    back = (kept.join(line_cat, "line_id")
            .groupBy("category_id")
            .agg(F.sum("rq").cast("decimal(38,4)").alias("units_returned"),
                 F.count_distinct("return_id").alias("returns")))
    sold_units = (sold.groupBy("category_id", "category_name")
                  .agg(F.sum("quantity").cast("bigint").alias("units_sold")))
    out = sold_units.join(back, "category_id", "left").select(
        "category_id", "category_name", "units_sold",
        F.coalesce("units_returned", F.lit(0).cast("decimal(38,4)")).alias("units_returned"),
        F.coalesce("returns", F.lit(0).cast("bigint")).alias("returns"))
    return out.select("category_id", "category_name", "units_sold", "units_returned",
                      (F.col("units_returned").cast("double") / F.col("units_sold")).alias("return_rate"),
                      "returns")


def net_revenue_by_month(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Gross order revenue, granted refunds and net revenue per month."""
    gross = orders.groupBy(month_start("placed_at").alias("month")).agg(F.sum("total").alias("g"))
    refunds = (returns.where(code_value("status").isin("approved", "received"))
               .groupBy(month_start("created_at").alias("month"))
               .agg(F.sum(F.col("quantity") * F.col("unit_refund_amount")).alias("r")))
    out = gross.join(refunds, "month", "full")
    # 30 digits leave room for the difference, which else would be rounded to six decimals.
    g = F.coalesce(F.col("g"), F.lit(0)).cast("decimal(30,8)")
    r = F.coalesce(F.col("r"), F.lit(0)).cast("decimal(30,8)")
    return out.select("month", g.cast("decimal(38,4)").alias("gross_revenue"), r.cast("decimal(38,8)").alias("refunds"),
                      (g - r).cast("decimal(38,8)").alias("net_revenue"))


def refunds_by_reason(returns: DataFrame) -> DataFrame:
    """Returns, items, refund value and rejected items per stated reason and action."""
    reason = strip_ws("reason")
    return (returns.withColumn("reason", F.when(F.length(reason) > 0, reason))
            .groupBy("reason", "action")
            .agg(F.count_distinct("return_id").alias("returns"), F.count("*").alias("items"),
                 F.sum(F.col("quantity") * F.col("unit_refund_amount")).cast("decimal(38,8)").alias("refund_amount"),
                 F.count_if(code_value("status") == "rejected").alias("rejected_items")))
