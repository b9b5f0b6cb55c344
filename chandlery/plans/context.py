"""Access to the exported tables and the cleaned views every job starts from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chandlery.operators import orders as orders_ops
from chandlery.operators import sales as sales_ops
from chandlery.sources import read_table
from chandlery.sources.publish import write_output


class Erp:
    """Lazy handles on one folder of exported tables.

    ``orders`` are current orders, ``lines`` order lines with exact repeats
    removed and ``sold`` the wide sales lines; each is a lazy plan, built once
    per job so Spark can reuse identical exchanges inside it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def orders(self) -> DataFrame:
        return orders_ops.current_orders(self.table("sale_orders"))

    @cached_property
    def lines(self) -> DataFrame:
        return orders_ops.unique_lines(self.table("order_lines"))

    @cached_property
    def sold(self) -> DataFrame:
        return sales_ops.sales_lines(self.orders, self.lines, self.table("product_variants"),
                                     self.table("products"), self.table("categories"))


def publish(df: DataFrame, name: str, enabled: bool | None = None) -> DataFrame:
    """Publish ``df`` as table ``name`` and return it read back; with ``enabled=False`` return it as it is."""
    return df if enabled is False else write_output(df, name)
