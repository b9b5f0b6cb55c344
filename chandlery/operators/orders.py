"""Current orders and order-level checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import code_value, month_start
from chandlery.functions.calendar import wall_hours
from chandlery.operators.versions import distinct_by_key, latest_per_key


def current_orders(sale_orders: DataFrame) -> DataFrame:
    """The current state of every order: its row with the greatest ``updated_at``."""
    return latest_per_key(sale_orders, "id", "updated_at")


def unique_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with exact repeats counted once (rows equal in id are copies)."""
    return distinct_by_key(order_lines, "id")


def orders_without_lines(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Current orders that no order line points to."""
    line_orders = order_lines.select(F.col("order_id").alias("id"))
    return (orders.join(line_orders, "id", "left_anti")
            .select(F.col("id").alias("order_id"), code_value("channel").alias("channel"),
                    "status", "total", "placed_at"))


def order_amount_checks(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose total is not subtotal minus discount, or whose subtotal is not the sum of lines."""
    sums = lines.groupBy(F.col("order_id").alias("id")).agg(
        F.sum("line_total").cast("decimal(38,4)").alias("lines_total"))
    joined = orders.join(sums, "id", "left")
    total_bad = F.col("total") != (F.col("subtotal") - F.col("discount_amount"))
    sub_bad = F.col("lines_total").isNotNull() & (F.col("lines_total") != F.col("subtotal"))
    return (joined.where(total_bad | sub_bad)
            .select(F.col("id").alias("order_id"), "subtotal", "discount_amount", "total",
                    "lines_total",
                    F.when(total_bad & sub_bad, "both").when(total_bad, "total")
                    .otherwise("subtotal").alias("issue")))


def line_total_mismatches(lines: DataFrame) -> DataFrame:
    """Lines whose stored total differs from quantity times unit price, exactly on decimals."""
    expected = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(38,4)")
    return (lines.withColumn("expected", expected)
            .where(F.col("line_total") != F.col("expected"))
            .select(F.col("id").alias("line_id"), "order_id", "quantity", "unit_price",
                    "line_total", "expected",
                    (F.col("line_total") - F.col("expected")).cast("decimal(38,4)").alias("difference")))


def future_dated_orders(orders: DataFrame, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Orders placed at or after the analysis time, with how many days ahead they lie."""
    ts = F.lit(as_of).cast("timestamp_ntz")
    return (orders.where(F.col("placed_at") >= ts)
            .select(F.col("id").alias("order_id"), "placed_at", "created_at",
                    code_value("channel").alias("channel"), "total",
                    F.datediff(F.to_date("placed_at"), F.to_date(ts)).cast("int").alias("days_ahead")))


def late_entered_orders(orders: DataFrame) -> DataFrame:
    """Per placement month: orders, orders entered over a day late, longest delay in hours."""
    return (orders.select(month_start("placed_at").alias("month"),
                          wall_hours("placed_at", "created_at").alias("delay_h"))
            .groupBy("month")
            .agg(F.count("*").alias("orders"),
                 F.count_if(F.col("delay_h") > 24).alias("late_orders"),
                 F.max("delay_h").alias("max_delay_hours"),
                 F.count_if(F.col("delay_h") < 0).alias("rows_before_placed")))
