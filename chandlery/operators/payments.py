"""Payment reconciliation, collection and method reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions import code_value, month_start


def _status() -> Column:
    return code_value("status")


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each current order's total against its approved and refunded payments."""
    per = (payments.groupBy(F.col("order_id").alias("id"))
           .agg(F.count("*").alias("payments"),
                F.sum(F.when(_status() == "approved", F.col("amount"))).alias("approved"),
                F.sum(F.when(_status() == "refunded", F.col("amount"))).alias("refunded")))
    zero = F.lit(0).cast("decimal(38,4)")
    out = (orders.select("id", "status", "total").join(per, "id", "left")
           .select(F.col("id").alias("order_id"), F.col("status").alias("order_status"), "total",
                   F.coalesce("payments", F.lit(0).cast("bigint")).alias("payments"),
                   F.coalesce(F.col("approved").cast("decimal(38,4)"), zero).alias("approved_amount"),
                   F.coalesce(F.col("refunded").cast("decimal(38,4)"), zero).alias("refunded_amount")))
    out = out.withColumn("balance", (F.col("total") - F.col("approved_amount")).cast("decimal(38,4)"))
    return out.withColumn("state", F.when(F.col("balance") == 0, "settled")
                          .when(F.col("balance") > 0, "underpaid").otherwise("overpaid"))


def unpaid_orders(orders: DataFrame, payments: DataFrame, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Open orders placed before ``as_of`` with no approved payment, with their age."""
    ts = F.lit(as_of).cast("timestamp_ntz")
    per = (payments.groupBy(F.col("order_id").alias("id"))
           .agg(F.count_if(_status() == "approved").alias("approved"),
                F.max_by("status", F.struct("updated_at", "id")).alias("last_payment_status")))
    return (orders.where((code_value("status") != "cancelled") & (F.col("placed_at") < ts))
            .join(per, "id", "left")
            .where(F.coalesce(F.col("approved"), F.lit(0)) == 0)
            .select(F.col("id").alias("order_id"), code_value("channel").alias("channel"), "status", "total",
                    "placed_at", F.datediff(F.to_date(ts), F.to_date("placed_at")).cast("int").alias("days_open"),
                    "last_payment_status"))


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Approved payment count, value and monthly share per method."""
    per = (payments.where(_status() == "approved")
           .groupBy(month_start("paid_at").alias("month"), "method")
           .agg(F.count("*").alias("payments"), F.sum("amount").cast("decimal(38,4)").alias("amount"),
                F.avg("installments").alias("avg_installments")))
    month_total = F.sum("amount").over(Window.partitionBy("month"))
    return per.select("month", "method", "payments", "amount",
                      (F.col("amount").cast("double") / month_total.cast("double")).alias("share"),
                      "avg_installments")


def payment_retry_outcomes(payments: DataFrame) -> DataFrame:
    """How orders whose first payment was refused end: recovered later, with the same method or not."""
    per = (payments.groupBy("order_id")
           .agg(F.min(F.struct("created_at", "id", F.col("status").alias("s"), "method")).alias("first"),
                F.collect_set(F.when(_status() == "approved",
                                     F.struct("created_at", "method"))).alias("approved")))
    refused = per.where(F.lower(F.col("first.s")) == "refused")
    later = F.filter("approved", lambda a: a["created_at"] > F.col("first.created_at"))
    same = F.filter(later, lambda a: a["method"] == F.col("first.method"))
    return (refused.groupBy(F.col("first.method").alias("method"))
            .agg(F.count("*").alias("refused_first_orders"),
                 F.count_if(F.size(later) > 0).alias("recovered"),
                 F.count_if(F.size(same) > 0).alias("recovered_same_method"))
            .withColumn("recovery_rate", F.col("recovered") / F.col("refused_first_orders")))
