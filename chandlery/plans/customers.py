"""Customer tables from the customer change export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chandlery.operators import customers as ops
from chandlery.plans.context import Erp, publish


def customer_history(spark: SparkSession, base_dir: str, publish_result: bool | None = None) -> DataFrame:
    """Validity intervals of every customer version, published as the history table."""
    out = ops.customer_history(Erp(spark, base_dir).table("customer_accounts"))
    return publish(out, "customer_history", publish_result)
