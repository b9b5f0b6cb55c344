"""Monthly demand series, gap filling and moving-average forecasts for all series at once.

Every step is partitioned by the series key: a series holds one row per month
of its span, so even the busiest product contributes a few dozen rows per
window partition, however many lines it sold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions import month_start

# The backtest horizon: the first quarter of 2026.
DEFAULT_TEST_MONTHS = ("2026-01-01", "2026-02-01", "2026-03-01")


def _date(value: str) -> F.Column:
    return F.lit(value).cast("date")


def month_after(month: str) -> str:
    """The first day of the month after ``month`` (``yyyy-MM-dd``)."""
    d = dt.date.fromisoformat(month)
    return (d.replace(year=d.year + 1, month=1) if d.month == 12 else d.replace(month=d.month + 1)).isoformat()


def month_before(month: str) -> str:
    """The first day of the month before ``month`` (``yyyy-MM-dd``)."""
    d = dt.date.fromisoformat(month)
    return (d.replace(year=d.year - 1, month=12) if d.month == 1 else d.replace(month=d.month - 1)).isoformat()


def monthly_demand(sold: DataFrame, keys: list[str], before: str | None = None) -> DataFrame:
    """Units per series key and month, from lines placed before the exclusive cutoff.

    The cutoff filters the raw timestamp so it reaches the scan.
    """
    s = sold if before is None else sold.where(F.col("placed_at") < F.lit(before).cast("timestamp_ntz"))
    return (s.groupBy(*keys, month_start("placed_at").alias("month"))
            .agg(F.sum("quantity").cast("bigint").alias("quantity")))


def fill_gaps(series: DataFrame, keys: list[str], through: str | None = None) -> DataFrame:
    """Insert zero months between each key's first and last month (or ``through`` when later).

    Adds ``filled`` (true for inserted months) and ``first_month``. Months
    before the first sale never appear.
    """
    span = series.groupBy(*keys).agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    end = F.col("last_month") if through is None else F.greatest("last_month", _date(through))
    grid = span.select(*keys, "first_month",
                       F.explode(F.sequence("first_month", end, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (grid.join(series, [*keys, "month"], "left")
            .select(*keys, "month", F.coalesce("quantity", F.lit(0).cast("bigint")).alias("quantity"),
                    F.col("quantity").isNull().alias("filled"), "first_month"))


def moving_average_backtest(filled: DataFrame, keys: list[str], test_months=DEFAULT_TEST_MONTHS,
                            window: int = 3) -> DataFrame:
    """One-step-ahead mean of the ``window`` preceding actual months, for the test months.

    The window runs over the whole gap-filled series before the test months
    are selected, so each forecast uses earlier actuals (earlier test months
    included) and never an earlier forecast. A forecast is null when any
    window month precedes the series' first month.
    """
    w = Window.partitionBy(*keys).orderBy("month").rowsBetween(-window, -1)
    fc = F.when(F.count("quantity").over(w) == window, F.avg("quantity").over(w))
    return (filled.withColumn("forecast", fc)
            .where(F.col("month").isin([_date(m) for m in test_months]))
            .select(*keys, "month", "forecast", F.col("quantity").alias("actual"),
                    F.abs(F.col("forecast") - F.col("actual")).alias("abs_error")))


def forecast_accuracy(backtest: DataFrame, keys: list[str]) -> DataFrame:
    """Mean absolute error and horizon totals over the scored months of each series."""
    scored = F.col("forecast").isNotNull()
    return (backtest.groupBy(*keys)
            .agg(F.count("*").alias("test_months"), F.count("forecast").alias("scored_months"),
                 F.avg("abs_error").alias("mae"),
                 F.bround(F.sum("forecast"), 0).cast("bigint").alias("forecast_total"),
                 F.coalesce(F.sum(F.when(scored, F.col("actual"))), F.lit(0)).cast("bigint").alias("actual_total")))


def next_month_forecast(filled: DataFrame, keys: list[str], as_of: str, window: int = 3) -> DataFrame:
    """Moving-average forecast of the month ``as_of`` from the series gap-filled through the month before."""
    last = month_before(as_of)
    ordered = Window.partitionBy(*keys).orderBy("month")
    w = ordered.rowsBetween(-(window - 1), 0)
    return (filled.withColumn("forecast", F.when(F.count("quantity").over(w) == window, F.avg("quantity").over(w)))
            .withColumn("months_of_history", F.row_number().over(ordered).cast("bigint"))
            .where(F.col("month") == _date(last))
            .select(*keys, _date(as_of).alias("month"), "forecast", F.col("quantity").alias("last_actual"),
                    "months_of_history"))


def seasonal_trend_backtest(filled: DataFrame, keys: list[str], test_months=DEFAULT_TEST_MONTHS) -> DataFrame:
    """Forecast the test months with a linear trend plus a month-of-year seasonal offset per series.

    Fitted on the months before the first test month only: the trend comes
    from Spark's ``regr_slope`` / ``regr_intercept`` aggregates over the month
    index, the seasonal offset is the mean residual of each calendar month.
    Forecasts are clipped at zero. Series with fewer than two
    training months have a null forecast.
    """
    start = _date(min(test_months))
    idx = (F.year("month") * 12 + F.month("month")).cast("double")
    s = filled.withColumn("t", idx).withColumn("moy", F.month("month"))
    train = s.where(F.col("month") < start)
    fit = (train.groupBy(*keys)
           .agg(F.regr_slope(F.col("quantity").cast("double"), "t").alias("b"),
                F.regr_intercept(F.col("quantity").cast("double"), "t").alias("a"),
                F.count("*").alias("n_train")))
    seasonal = (train.join(fit, keys)
                .groupBy(*keys, "moy")
                .agg(F.avg(F.col("quantity") - (F.col("a") + F.col("b") * F.col("t"))).alias("season")))
    test = s.where(F.col("month").isin([_date(m) for m in test_months]))
    pred = F.when(F.col("a").isNotNull(), F.greatest(
        F.lit(0.0), F.col("a") + F.col("b") * F.col("t") + F.coalesce("season", F.lit(0.0))))
    return (test.join(fit.where(F.col("n_train") >= 2), keys, "left").join(seasonal, [*keys, "moy"], "left")
            .select(*keys, "month", pred.alias("forecast"), F.col("quantity").alias("actual"),
                    F.abs(pred - F.col("quantity")).alias("abs_error")))


def select_method(series: DataFrame, keys: list[str], as_of: str, window: int = 3, test_months: int = 12) -> DataFrame:
    """Forecast month ``as_of`` per series with whichever of two methods erred less in the months before it.

    ``moving_average`` is the mean of the ``window`` months before, ``last_year`` the quantity of the same month a year
    earlier; a forecast that needs a month before the series' first is null. Errors are compared over those of the
    last ``test_months`` months for which both methods have a forecast, rounded to 6 decimals; the moving
    average wins ties and series without such a month. ``series`` holds months before ``as_of`` only.
    """
    filled = fill_gaps(series, keys, as_of)
    ordered = Window.partitionBy(*keys).orderBy("month")
    before = ordered.rowsBetween(-window, -1)
    now = F.col("month") == _date(as_of)
    methods = {"moving_average": F.when(F.count("quantity").over(before) == window, F.avg("quantity").over(before)),
               "last_year": F.lag("quantity", 12).over(ordered).cast("double")}
    both = filled.withColumns(methods).where(F.col("month") >= F.add_months(_date(as_of), -test_months))
    tested = ~now & F.col("moving_average").isNotNull() & F.col("last_year").isNotNull()
    scores = both.groupBy(*keys).agg(
        F.count_if(tested).alias("test_months"),
        *(F.avg(F.when(tested, F.abs(F.col(m) - F.col("quantity")))).alias(f"mae_{m}") for m in methods),
        *(F.max(F.when(now, F.col(m))).alias(m) for m in methods))
    better = F.coalesce(F.round("mae_last_year", 6) < F.round("mae_moving_average", 6), F.lit(False))
    return scores.select(*keys, "test_months", "mae_moving_average", "mae_last_year",
                         F.when(better, "last_year").otherwise("moving_average").alias("method"), _date(as_of).alias("month"),
                         F.when(better, F.col("last_year")).otherwise(F.col("moving_average")).alias("forecast"))
