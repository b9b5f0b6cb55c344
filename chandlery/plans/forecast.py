"""Demand forecasting jobs: monthly series, gap filling, moving-average backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.operators import forecast as ops
from chandlery.plans.context import Erp, publish

NAME_KEY = ["product_name"]
SKU_KEYS = ["product_variant_id", "location_id"]


def monthly_product_demand(spark: SparkSession, base_dir: str, before: str | None = None) -> DataFrame:
    """Units per product name and month before an optional cutoff; shared names merge on purpose."""
    return ops.monthly_demand(Erp(spark, base_dir).sold, NAME_KEY, before)


def demand_gap_fill(spark: SparkSession, base_dir: str, through: str | None = None) -> DataFrame:
    """Each name's monthly series with zero months between its first and last sale."""
    series = ops.monthly_demand(Erp(spark, base_dir).sold, NAME_KEY)
    return ops.fill_gaps(series, NAME_KEY, through).drop("first_month")


def _backtest(sold: DataFrame, keys: list[str], test_months, window: int) -> DataFrame:
    last = max(test_months)
    series = ops.monthly_demand(sold, keys, before=ops.month_after(last))
    return ops.moving_average_backtest(ops.fill_gaps(series, keys, last), keys, test_months, window)


def moving_average_backtest(spark: SparkSession, base_dir: str, window: int = 3,
                            test_months=ops.DEFAULT_TEST_MONTHS) -> DataFrame:
    """Three-month moving-average backtest of every product name over the test months."""
    return _backtest(Erp(spark, base_dir).sold, NAME_KEY, test_months, window)


def forecast_accuracy(spark: SparkSession, base_dir: str, window: int = 3,
                      test_months=ops.DEFAULT_TEST_MONTHS) -> DataFrame:
    """MAE and horizon totals of the moving-average backtest per product name."""
    return ops.forecast_accuracy(moving_average_backtest(spark, base_dir, window, test_months), NAME_KEY)


def best_selling_name(sold: DataFrame, before: str) -> DataFrame:
    """One row: the product name with most units before ``before``, ties to the smallest name."""
    return (sold.where(F.col("placed_at") < F.lit(before).cast("timestamp_ntz"))
            .groupBy("product_name").agg(F.sum("quantity").alias("units"))
            .orderBy(F.desc("units"), F.asc("product_name")).limit(1).select("product_name"))


def named_product_forecast(spark: SparkSession, base_dir: str, name: str | None = None, window: int = 3,
                           test_months=ops.DEFAULT_TEST_MONTHS, publish_result: bool | None = None) -> DataFrame:
    """Whole forecast job for one product name: series, gaps, backtest and score on every row.

    Without a name the best-selling name before the horizon's end is used;
    it is a one-row frame broadcast into a semi join, so nothing is collected.
    """
    sold = Erp(spark, base_dir).sold
    if name is None:
        chosen = best_selling_name(sold, ops.month_after(max(test_months)))
        sold = sold.join(F.broadcast(chosen), "product_name", "left_semi")
    else:
        sold = sold.where(F.col("product_name") == F.lit(name))
    bt = _backtest(sold, NAME_KEY, test_months, window)
    acc = ops.forecast_accuracy(bt, NAME_KEY).select("product_name", "mae", "forecast_total", "actual_total")
    out = bt.join(acc, "product_name").select("product_name", "month", "forecast", "actual", "abs_error",
                                                 "mae", "forecast_total", "actual_total")
    return publish(out, "named_product_forecast", publish_result)


def next_month_demand_forecast(spark: SparkSession, base_dir: str, as_of: str = "2026-07-01", window: int = 3,
                               publish_result: bool | None = None) -> DataFrame:
    """Next month's moving-average forecast for every product name, published for restocking."""
    series = ops.monthly_demand(Erp(spark, base_dir).sold, NAME_KEY, before=as_of)
    filled = ops.fill_gaps(series, NAME_KEY, ops.month_before(as_of))
    out = ops.next_month_forecast(filled, NAME_KEY, as_of, window)
    return publish(out, "next_month_demand_forecast", publish_result)


def variant_location_demand_backtest(spark: SparkSession, base_dir: str, window: int = 3,
                                     test_months=ops.DEFAULT_TEST_MONTHS) -> DataFrame:
    """The moving-average backtest per variant and store location."""
    erp = Erp(spark, base_dir)
    lines = erp.lines.select("order_id", "product_variant_id", "quantity")
    orders = erp.orders.select(F.col("id").alias("order_id"), "location_id", "placed_at")
    return _backtest(lines.join(orders, "order_id"), SKU_KEYS, test_months, window)


def seasonal_demand_forecast(spark: SparkSession, base_dir: str,
                             test_months=ops.DEFAULT_TEST_MONTHS) -> DataFrame:
    """Trend-plus-seasonality backtest per product name over the test months."""
    last = max(test_months)
    series = ops.monthly_demand(Erp(spark, base_dir).sold, NAME_KEY, before=ops.month_after(last))
    return ops.seasonal_trend_backtest(ops.fill_gaps(series, NAME_KEY, last), NAME_KEY, test_months)


def demand_method_selection(spark: SparkSession, base_dir: str, as_of: str = "2026-07-01",
                            publish_result: bool | None = None) -> DataFrame:
    """Next month's forecast for every product name by the method that predicted its last year best."""
    series = ops.monthly_demand(Erp(spark, base_dir).sold, NAME_KEY, before=as_of)
    return publish(ops.select_method(series, NAME_KEY, as_of), "demand_method_selection", publish_result)
