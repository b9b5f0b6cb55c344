"""Payment and returns reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chandlery.operators import payments as ops
from chandlery.operators import returns as rops
from chandlery.operators.versions import distinct_by_key
from chandlery.plans.context import Erp


def _payments(erp: Erp) -> DataFrame:
    return distinct_by_key(erp.table("payments"), "id")


def _returns(erp: Erp) -> DataFrame:
    return distinct_by_key(erp.table("return_items"), "id")


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current order's total against its approved and refunded payments."""
    erp = Erp(spark, base_dir)
    return ops.payment_reconciliation(erp.orders, _payments(erp))


def unpaid_orders(spark: SparkSession, base_dir: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Open orders without an approved payment, with their age."""
    erp = Erp(spark, base_dir)
    return ops.unpaid_orders(erp.orders, _payments(erp), as_of)


def payment_method_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved payments per month and method with the method's monthly share."""
    return ops.payment_method_mix(_payments(Erp(spark, base_dir)))


def payment_retry_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose first payment was refused, and whether they were recovered."""
    return ops.payment_retry_outcomes(_payments(Erp(spark, base_dir)))


def returns_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units returned against units sold per category."""
    erp = Erp(spark, base_dir)
    return rops.returns_rate_by_category(erp.sold, _returns(erp))


def net_revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross revenue, refunds and net revenue per month."""
    erp = Erp(spark, base_dir)
    return rops.net_revenue_by_month(erp.orders, _returns(erp))


def refunds_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returns, items and refunds per reason and action."""
    return rops.refunds_by_reason(_returns(Erp(spark, base_dir)))
