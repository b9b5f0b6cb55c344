"""Sales and customer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions import code_value, month_start
from chandlery.operators import calendar as cal_ops
from chandlery.operators import orders as orders_ops
from chandlery.operators import sales as ops
from chandlery.plans.context import Erp, publish


def current_orders(spark: SparkSession, base_dir: str, publish_result: bool | None = None) -> DataFrame:
    """The current state of every order, published as the current-orders table."""
    return publish(Erp(spark, base_dir).orders, "current_orders", publish_result)


def sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per sold line: line, current order, variant, product and category."""
    return Erp(spark, base_dir).sold


def customer_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, frequency, average ticket and category breadth per buying customer."""
    erp = Erp(spark, base_dir)
    return ops.customer_metrics(erp.orders, erp.sold)


def loyal_customers(spark: SparkSession, base_dir: str, min_categories: int = 13, k: int = 10) -> DataFrame:
    """The k best average tickets among customers buying from at least min_categories categories."""
    return ops.loyal_customers(customer_metrics(spark, base_dir), min_categories, k)


def loyal_cohort_top_category(spark: SparkSession, base_dir: str, min_categories: int = 13,
                              cohort_size: int = 10, k: int = 1,
                              publish_result: bool | None = None) -> DataFrame:
    """Whole loyal-customer job: metrics, loyal list, then the cohort's top category by units.

    The metrics table and the loyal list are published as intermediate tables
    (when a shared folder is set) and the category query reads the published
    list, so the three results always agree.
    """
    erp = Erp(spark, base_dir)
    metrics = publish(ops.customer_metrics(erp.orders, erp.sold), "customer_metrics", publish_result)
    loyal = publish(ops.loyal_customers(metrics, min_categories, cohort_size), "loyal_customers",
                    publish_result)
    top = ops.cohort_top_categories(loyal, erp.sold, k)
    return publish(top, "loyal_cohort_top_category", publish_result)


def sales_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, customers, buying customers, products, revenue and average ticket."""
    erp = Erp(spark, base_dir)
    return ops.sales_kpis(erp.orders, erp.table("customer_accounts"), erp.table("products"))


def sales_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """A complete day calendar from the first to the last order."""
    return cal_ops.sales_calendar(Erp(spark, base_dir).orders)


def weekday_store_sales(spark: SparkSession, base_dir: str, channel: str = "pos",
                        publish_result: bool | None = None) -> DataFrame:
    """Mean daily store sales per weekday over the complete calendar, weakest day first."""
    erp = Erp(spark, base_dir)
    out = cal_ops.weekday_store_sales(erp.orders, cal_ops.sales_calendar(erp.orders), channel)
    return publish(out, "weekday_store_sales", publish_result)


def location_weekday_sales(spark: SparkSession, base_dir: str, channel: str = "pos") -> DataFrame:
    """Mean daily store sales per location and weekday over the complete calendar."""
    erp = Erp(spark, base_dir)
    return cal_ops.location_weekday_sales(erp.orders, erp.table("store_locations"),
                                          cal_ops.sales_calendar(erp.orders), channel)


def daily_channel_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per calendar day and channel, zero on days without sales."""
    return cal_ops.daily_channel_revenue(Erp(spark, base_dir).orders)


def channel_ticket_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, revenue and average ticket per month and channel."""
    return ops.channel_ticket_by_month(Erp(spark, base_dir).orders)


def category_sales_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, lines, units and line revenue per month and category."""
    return ops.category_sales_by_month(Erp(spark, base_dir).sold)


def category_revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and revenue per category, own and including all descendant categories."""
    erp = Erp(spark, base_dir)
    return ops.category_revenue_rollup(erp.sold, erp.table("categories"))


def customer_acquisition_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active, new and returning customers per month."""
    return ops.customer_acquisition_by_month(Erp(spark, base_dir).orders)


def customer_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each starting month buy again in every later month."""
    return ops.customer_retention_cohorts(Erp(spark, base_dir).orders)


def salesperson_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, revenue, ticket, customers and store share per salesperson and year."""
    return ops.salesperson_performance(Erp(spark, base_dir).orders)


def tax_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Taxable value, ICMS and IPI per month from the sold lines' rates."""
    erp = Erp(spark, base_dir)
    return ops.tax_by_month(erp.sold, erp.lines)


def top_selling_variants(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k best-selling variants by units with their unit share."""
    return ops.top_selling_variants(Erp(spark, base_dir).sold, k)


def variant_gross_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, cost and gross margin per sold variant."""
    erp = Erp(spark, base_dir)
    return ops.variant_gross_margin(erp.sold, erp.table("product_variants"))


def orders_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders with no order line."""
    erp = Erp(spark, base_dir)
    return orders_ops.orders_without_lines(erp.orders, erp.table("order_lines"))


def order_amount_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose header amounts disagree with each other or with their lines."""
    erp = Erp(spark, base_dir)
    return orders_ops.order_amount_checks(erp.orders, erp.lines)


def line_total_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose total is not quantity times unit price."""
    return orders_ops.line_total_mismatches(Erp(spark, base_dir).lines)


def future_dated_orders(spark: SparkSession, base_dir: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Orders placed at or after the analysis time."""
    return orders_ops.future_dated_orders(Erp(spark, base_dir).orders, as_of)


def late_entered_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry delays per placement month."""
    return orders_ops.late_entered_orders(Erp(spark, base_dir).orders)


def approx_monthly_distinct_customers(spark: SparkSession, base_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Orders and estimated distinct customers per month and channel.

    Each group keeps one HyperLogLog sketch of fixed size (``2^lg_config_k``
    slots at most), merged across tasks; small groups stay in the sketch's
    exact list mode.
    """
    return (Erp(spark, base_dir).orders
            .groupBy(month_start("placed_at").alias("month"), code_value("channel").alias("channel"))
            .agg(F.count("*").alias("orders"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
                 .cast("double").alias("customers_estimate")))


def approx_order_value_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10000,
                                   grid: int = 1000) -> DataFrame:
    """Orders and one-pass estimates of the 50th, 95th and 99th percentiles of order value per channel.

    One fixed-size quantile sketch per channel (``percentile_approx``) is read
    at ``grid + 1`` evenly spaced fractions; each wanted percentile is then
    interpolated between the estimated values at the two ranks around
    position p * (n - 1), as the exact definition does.
    """
    fractions = [j / grid for j in range(grid + 1)]
    q = F.percentile_approx(F.col("total").cast("double"), fractions, accuracy)
    per = (Erp(spark, base_dir).orders.groupBy(code_value("channel").alias("channel"))
           .agg(F.count("*").alias("orders"), q.alias("_q")))

    def at_rank(rank):
        # The sketch read at fraction j / grid returns the value at rank ceil(j * n / grid) - 1,
        # so the smallest grid point reaching ``rank`` is floor(rank * grid / n) + 1 (1-based: + 1).
        j = F.least(F.lit(grid), F.floor(rank * F.lit(grid) / F.col("orders")) + 1)
        return F.element_at("_q", (j + 1).cast("int"))

    def estimate(p):
        pos = F.lit(p) * (F.col("orders") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        return at_rank(lo) + (pos - lo) * (at_rank(hi) - at_rank(lo))

    return per.select("channel", "orders", estimate(0.5).alias("p50"), estimate(0.95).alias("p95"),
                      estimate(0.99).alias("p99"))
