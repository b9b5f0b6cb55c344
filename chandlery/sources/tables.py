"""Reading the ERP exports stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eleven exported tables of the store chain.
ERP_TABLES = [
    "categories", "products", "product_variants", "store_locations", "customer_accounts",
    "sale_orders", "order_lines", "payments", "stock_movements", "return_items", "csv_exports",
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one exported table. Projection and filters are pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(base_dir, name))
