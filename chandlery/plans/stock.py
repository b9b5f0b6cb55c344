"""Stock ledger reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.text import strip_ws
from chandlery.functions.values import as_date, as_timestamp_ntz, convert
from chandlery.operators import stock as ops
from chandlery.operators.csv_exports import table_of
from chandlery.plans.context import Erp, publish
from chandlery.plans.ingest import Exports


def stock_on_hand(spark: SparkSession, base_dir: str, as_of: str | None = None,
                  publish_result: bool | None = None) -> DataFrame:
    """Stock on hand per variant and location, published as the stock position table."""
    out = ops.stock_on_hand(Erp(spark, base_dir).table("stock_movements"), as_of)
    return publish(out, "stock_on_hand", publish_result)


def stock_running_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance after every movement per variant and location."""
    return ops.stock_running_balance(Erp(spark, base_dir).table("stock_movements"))


def negative_stock_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variant-location pairs whose balance went below zero."""
    erp = Erp(spark, base_dir)
    return ops.negative_stock_events(ops.stock_running_balance(erp.table("stock_movements")),
                                     erp.table("product_variants"))


def stock_sales_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale movements that disagree with the order line they cite."""
    erp = Erp(spark, base_dir)
    return ops.stock_sales_reconciliation(erp.table("stock_movements"), erp.lines)


def stock_cover_days(spark: SparkSession, base_dir: str, as_of: str = "2026-07-01 00:00:00",
                     days: int = 90) -> DataFrame:
    """Days of stock left at the recent sales rate."""
    return ops.stock_cover_days(Erp(spark, base_dir).table("stock_movements"), as_of, days)


def exported_stock_levels(raw: DataFrame) -> DataFrame:
    """The counted quantities in the raw exports, converted; a cell that does not convert is null."""
    raw = raw.where(table_of(F.col("file_name")) == "stock_levels")
    exports = Exports(raw)
    place = {r["column_name"]: r["ordinal"] - 1 for r in exports.columns.collect()}

    def cell(name: str):
        return strip_ws(F.get("vals", F.lit(place[name])) if name in place else F.lit(None).cast("string"))

    return exports.rows.join(raw.select("file_name", "line_no", "export_id"), ["file_name", "line_no"]).select(
        convert(cell("product_variant_id"), "INTEGER").alias("product_variant_id"), convert(cell("location_id"), "INTEGER").alias("location_id"),
        convert(cell("quantity_on_hand"), "NUMERIC(18,4)").alias("quantity"), "export_id",
        F.coalesce(as_timestamp_ntz(cell("updated_at")), as_date(cell("updated_at")).cast("timestamp_ntz")).alias("counted_at"))


def stock_valuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value of the stock on hand per location and category, opened by the exported stock levels."""
    erp = Erp(spark, base_dir)
    return ops.stock_valuation(exported_stock_levels(erp.table("csv_exports")), erp.table("stock_movements"), *map(
        erp.table, ("product_variants", "products", "categories", "store_locations")))
