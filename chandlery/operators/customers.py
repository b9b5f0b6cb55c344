"""Customer change log: current snapshot and validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chandlery.operators.versions import latest_per_key


def customer_current_snapshot(accounts: DataFrame) -> DataFrame:
    """One row per customer id: its latest version, as stored."""
    return latest_per_key(accounts, "id", "updated_at")


def customer_history(accounts: DataFrame) -> DataFrame:
    """One validity interval per customer version (distinct id and updated_at).

    ``valid_to`` is the next version's ``updated_at``; the window holds one
    customer's versions, which stay few even for busy accounts.
    """
    versions = (accounts.groupBy("id", "updated_at")
                .agg(F.first("email").alias("email"), F.first("phone").alias("phone"),
                     F.first("is_active").alias("is_active"), F.first("legal_name").alias("legal_name")))
    nxt = F.lead("updated_at").over(Window.partitionBy("id").orderBy("updated_at"))
    return (versions.withColumn("valid_to", nxt)
            .select("id", F.col("updated_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), "email", "phone", "is_active",
                    "legal_name"))
