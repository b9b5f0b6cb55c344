"""Complete day calendars and weekday sales over them.

Averages over a calendar that includes days without sales are the point of
these reports: a weekday on which stores are often closed must look weak. The
calendar has one row per day between the first and last order, so its size
grows with the time span, never with the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions import code_value, div_round_half_away, iso_weekday, weekday_name


def _zero() -> Column:
    return F.lit(0).cast("decimal(38,4)")


def sales_calendar(orders: DataFrame) -> DataFrame:
    """Every date from the earliest to the latest placement date of the orders."""
    bounds = orders.agg(F.min(F.to_date("placed_at")).alias("lo"), F.max(F.to_date("placed_at")).alias("hi"))
    days = bounds.where(F.col("lo") <= F.col("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select("date", iso_weekday("date").alias("iso_weekday"),
                       weekday_name(iso_weekday("date")).alias("weekday_name"),
                       F.year("date").alias("year"), F.month("date").alias("month"),
                       iso_weekday("date").isin(6, 7).alias("is_weekend"))


def _store_orders(orders: DataFrame, channel: str) -> DataFrame:
    return orders.where(code_value("channel") == F.lit(channel))


def weekday_store_sales(orders: DataFrame, calendar: DataFrame, channel: str = "pos") -> DataFrame:
    """Mean daily store sales per ISO weekday with days without sales counted as zero.

    Also reports the mean over selling days only, which is the biased figure
    the calendar corrects. Rank 1 is the weakest weekday.
    """
    daily = (_store_orders(orders, channel).groupBy(F.to_date("placed_at").alias("date"))
             .agg(F.sum("total").alias("sales")))
    per = (calendar.select("date", "iso_weekday", "weekday_name").join(daily, "date", "left")
           .groupBy("iso_weekday", "weekday_name")
           .agg(F.count("*").alias("days"), F.count("sales").alias("selling_days"),
                F.coalesce(F.sum("sales"), _zero()).cast("decimal(38,4)").alias("revenue")))
    per = (per.withColumn("avg_sales", div_round_half_away("revenue", "days"))
              .withColumn("avg_selling_day_sales", div_round_half_away("revenue", "selling_days")))
    w = Window.orderBy(F.asc("avg_sales"), F.asc("iso_weekday"))
    return per.select("iso_weekday", "weekday_name", "days", "selling_days", "revenue", "avg_sales",
                      "avg_selling_day_sales", F.row_number().over(w).cast("int").alias("rank"))


def location_weekday_sales(orders: DataFrame, locations: DataFrame, calendar: DataFrame,
                           channel: str = "pos") -> DataFrame:
    """Mean daily store sales per location and ISO weekday over the complete calendar."""
    daily = (_store_orders(orders, channel)
             .groupBy("location_id", F.to_date("placed_at").alias("date"))
             .agg(F.sum("total").alias("sales")))
    cal = calendar.select("date", "iso_weekday")
    days = cal.groupBy("iso_weekday").agg(F.count("*").alias("days"))
    sold = (daily.join(cal, "date")
            .groupBy("location_id", "iso_weekday")
            .agg(F.count("*").alias("selling_days"), F.sum("sales").alias("revenue")))
    # Seven weekday rows per selling location, built by exploding an array.
    grid = (daily.select("location_id").distinct()
            .select("location_id", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("iso_weekday")))
    names = locations.select(F.col("id").alias("location_id"), F.col("name").alias("location_name"))
    out = (grid.join(days, "iso_weekday").join(sold, ["location_id", "iso_weekday"], "left")
           .join(names, "location_id", "left")
           .select("location_id", "location_name", "iso_weekday", "days",
                   F.coalesce("selling_days", F.lit(0).cast("bigint")).alias("selling_days"),
                   F.coalesce("revenue", _zero()).cast("decimal(38,4)").alias("revenue")))
    out = out.withColumn("avg_sales", div_round_half_away("revenue", "days"))
    w = Window.partitionBy("location_id").orderBy(F.asc("avg_sales"), F.asc("iso_weekday"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def daily_channel_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per calendar date and channel, with zero rows for empty days.

    The date-by-channel grid is built without a cross join: each channel row
    carries the global date bounds (a window over the few channel rows) and
    explodes its own day sequence.
    """
    o = orders.select(code_value("channel").alias("channel"), F.to_date("placed_at").alias("date"), "total")
    daily = o.groupBy("date", "channel").agg(F.count("*").alias("orders"), F.sum("total").alias("revenue"))
    span = daily.groupBy("channel").agg(F.min("date").alias("lo_c"), F.max("date").alias("hi_c"))
    everywhere = Window.partitionBy()
    grid = (span.select("channel", F.min("lo_c").over(everywhere).alias("lo"),
                        F.max("hi_c").over(everywhere).alias("hi"))
            .select("channel", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")))
    return (grid.join(daily, ["date", "channel"], "left")
            .select("date", "channel", F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
                    F.coalesce("revenue", _zero()).cast("decimal(38,4)").alias("revenue")))
