"""The business dashboard: all its pages from one run, published together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.plans import forecast, quality, recommend, sales
from chandlery.plans.context import Erp
from chandlery.sources.publish import publish_tables, read_published


def page_values(result: DataFrame, page: str, item: str | None, metrics: list[str], label: str | None = None) -> DataFrame:
    """One row per row of ``result`` and metric. Without an item column the result is one row, called ``all``."""
    name = F.lit("all") if item is None else F.col(item).cast("string")
    values = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics))
    return (result.select(F.lit(page).alias("page"), name.alias("item"), (name if label is None else F.col(label)).alias("label"),
                          F.inline(values)).select("page", "item", "metric", "label", "value"))


def dashboard_refresh(spark: SparkSession, base_dir: str, forecast_name: str | None = None, recommendation_name: str | None = None,
                      root: str | None = None) -> DataFrame:
    """Compute every page and publish them together; returns all pages, read back.

    Pages are the headline figures, table volumes, loyal customers, sales by weekday, and a forecast and recommendations
    for the named products (or the defaults of those jobs). A name that no sold product has is an error. On any
    failure the pages published before stay as they are.
    """
    sold = Erp(spark, base_dir).sold
    for name in filter(lambda n: n is not None, (forecast_name, recommendation_name)):
        if sold.where(F.col("product_name") == F.lit(name)).isEmpty():
            raise ValueError(f"no sold product is named {name!r}")
    weekdays = sales.weekday_store_sales(spark, base_dir)
    pages = {
        "sales_kpis": page_values(sales.sales_kpis(spark, base_dir), "sales_kpis", None,
                                  ["orders", "customers", "products", "revenue", "avg_ticket"]),
        "table_volumes": page_values(quality.table_volumes(spark, base_dir), "table_volumes", "table_name", ["row_count"]),
        "loyal_customers": page_values(sales.loyal_customers(spark, base_dir), "loyal_customers", "customer_id", ["rank", "avg_ticket"]),
        "weekday_store_sales": page_values(weekdays, "weekday_store_sales", "iso_weekday", ["rank", "avg_sales"], "weekday_name"),
        "named_product_forecast": page_values(
            forecast.named_product_forecast(spark, base_dir, forecast_name, publish_result=False), "named_product_forecast", "month",
            ["forecast", "actual", "mae"], "product_name"),
        "named_product_recommendations": page_values(
            recommend.named_product_recommendations(spark, base_dir, recommendation_name), "named_product_recommendations", "other_id",
            ["rank", "similarity"], "other_name"),
    }
    version = publish_tables(spark, pages, "dashboard", root)
    return reduce(DataFrame.unionByName, (read_published(spark, "dashboard", page, root, version) for page in pages))
