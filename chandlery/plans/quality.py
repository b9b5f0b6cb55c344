"""Data-quality reports over the exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chandlery.functions import code_value, month_start
from chandlery.operators import quality as ops
from chandlery.operators import stats
from chandlery.plans.context import Erp
from chandlery.sources import ERP_TABLES

# Declared schema of the typed tables: the columns allowed to be null, and the
# text columns exempt from the 255-character limit. Every other column is required
# and every other text column is limited to 255 characters.
NULLABLE_COLUMNS = {
    "categories": {"parent_category_id"},
    "products": {"description"},
    "product_variants": {"barcode_ean"},
    "store_locations": {"complement"},
    "customer_accounts": {"trade_name", "state_registration", "email", "phone"},
    "sale_orders": {"salesperson_id"},
    "order_lines": set(),
    "payments": {"paid_at"},
    "stock_movements": {"reference_table", "reference_id", "employee_id", "notes"},
    "return_items": {"reason", "exchange_variant_id"},
}
LONG_TEXT_COLUMNS = {
    "products": {"description"},
    "stock_movements": {"notes"},
    "return_items": {"reason"},
}

# References checked for orphans: (child table, child column, parent table); parents are matched on id.
REFERENCES = [
    ("order_lines", "order_id", "sale_orders"),
    ("order_lines", "product_variant_id", "product_variants"),
    ("sale_orders", "customer_id", "customer_accounts"),
    ("sale_orders", "location_id", "store_locations"),
    ("payments", "order_id", "sale_orders"),
    ("stock_movements", "product_variant_id", "product_variants"),
    ("stock_movements", "location_id", "store_locations"),
    ("return_items", "order_id", "sale_orders"),
    ("return_items", "order_item_id", "order_lines"),
    ("product_variants", "product_id", "products"),
    ("products", "category_id", "categories"),
    ("categories", "parent_category_id", "categories"),
]

# Coded text columns whose raw spellings are audited.
CODED_COLUMNS = [
    ("sale_orders", "channel"), ("sale_orders", "status"), ("payments", "method"),
    ("payments", "status"), ("stock_movements", "movement_type"), ("return_items", "status"),
    ("return_items", "action"),
]


def _all_tables(erp: Erp, names: list[str] = ERP_TABLES) -> dict[str, DataFrame]:
    return {n: erp.table(n) for n in names}


def orders_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the raw orders export: size, time range, value range, negatives and nulls."""
    return ops.orders_profile(Erp(spark, base_dir).table("sale_orders"))


def null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts for every column of every exported table."""
    return ops.null_audit(_all_tables(Erp(spark, base_dir)))


def table_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and distinct keys per table, with a total row."""
    return ops.table_volumes(_all_tables(Erp(spark, base_dir)))


def exact_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows repeated verbatim in each exported table."""
    return ops.exact_duplicate_rows(_all_tables(Erp(spark, base_dir)))


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """References whose target row does not exist, per checked reference."""
    erp = Erp(spark, base_dir)
    return ops.orphan_references([(c, erp.table(c), col, p, erp.table(p)) for c, col, p in REFERENCES])


def typed_table_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the declared schema: nulls in required columns, long text, duplicate keys."""
    erp = Erp(spark, base_dir)
    return ops.table_constraints(_all_tables(erp, list(NULLABLE_COLUMNS)), NULLABLE_COLUMNS, LONG_TEXT_COLUMNS)


def categorical_value_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw spellings of coded columns and what each normalises to."""
    erp = Erp(spark, base_dir)
    return ops.categorical_value_audit([(t, erp.table(t), c) for t, c in CODED_COLUMNS])


def duplicate_product_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product names shared by several ids, with each id's sales."""
    erp = Erp(spark, base_dir)
    return ops.duplicate_product_names(erp.table("products"), erp.table("product_variants"), erp.lines, erp.orders)


def order_value_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order value distribution per channel and overall: moments and exact percentiles."""
    orders = Erp(spark, base_dir).orders.withColumn("channel", code_value("channel"))
    return stats.order_value_statistics(orders)


def order_value_distribution_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the spread of order values develops: exact percentiles per month and channel."""
    orders = Erp(spark, base_dir).orders.select(month_start("placed_at").alias("month"), code_value("channel").alias("channel"), "total")
    return stats.order_value_distribution(orders)


def order_total_outliers(spark: SparkSession, base_dir: str, k: float = 1.5) -> DataFrame:
    """Orders outside the interquartile fences of all order totals."""
    orders = Erp(spark, base_dir).orders.withColumn("channel", code_value("channel"))
    return stats.iqr_outliers(orders, k)


