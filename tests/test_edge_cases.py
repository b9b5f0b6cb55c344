"""Hand-worked cases: late data, deep category trees, exact decimals, time zones and part files."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from chandlery.operators import orders, returns, sales
from chandlery.operators.forecast import seasonal_trend_backtest
from chandlery.operators.versions import latest_per_key
from chandlery.plans import sales as sales_plans
from chandlery.plans.merges import merge_daily_batches
from chandlery.sources.upsert import UpsertTable
from chandlery.streaming import jobs


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_late_and_out_of_order_rows_are_merged(spark):
    rows = [(1, "a", dt.datetime(2026, 1, 5, 9)), (2, "b", dt.datetime(2026, 1, 5, 18)), (1, "c", dt.datetime(2026, 1, 7, 8)),
            (3, "d", dt.datetime(2026, 1, 2, 8)), (1, "old", dt.datetime(2026, 1, 6, 8))]
    whole = spark.createDataFrame(rows, "id long, status string, updated_at timestamp_ntz")
    target = UpsertTable(spark, tempfile.mkdtemp(prefix="late-"), "orders")
    for k in range(len(rows)):
        merge_daily_batches(spark.createDataFrame(rows[k:k + 1], whole.schema), target)
    assert sorted(map(tuple, target.current().collect())) == sorted(map(tuple, latest_per_key(whole).collect()))


def test_jobs_read_only_the_columns_they_use(spark, sf0001):
    plan = sales_plans.channel_ticket_by_month(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "order_number" not in plan and "discount_amount" not in plan


def test_category_trees_of_any_depth_roll_up(spark):
    n = 70
    categories = spark.createDataFrame([(k, f"c{k}", k - 1 if k else None) for k in range(n)],
                                       "id int, name string, parent_category_id int")
    sold = spark.createDataFrame([(n - 1, 2, Decimal(5))], "category_id int, quantity int, line_total decimal(18,4)")
    rows = {r.category_id: r for r in sales.category_revenue_rollup(sold, categories).collect()}
    assert len(rows) == n and all(r.subtree_units == 2 and r.root_id == 0 and r.depth == k for k, r in rows.items())
    with pytest.raises(ValueError):
        sales.category_revenue_rollup(sold, spark.createDataFrame([(1, "x", 2), (2, "y", 1)], categories.schema))


def test_net_revenue_keeps_eight_decimals(spark):
    day = dt.datetime(2026, 1, 5)
    sold = spark.createDataFrame([(day, Decimal(100))], "placed_at timestamp_ntz, total decimal(18,4)")
    back = spark.createDataFrame([("approved", day, Decimal("1.2345"), Decimal("1.2345"))],
                                 "status string, created_at timestamp_ntz, quantity decimal(18,4), unit_refund_amount decimal(18,4)")
    assert returns.net_revenue_by_month(sold, back).first().net_revenue == Decimal("98.47600975")


def test_delays_and_hours_are_wall_clock(spark, new_york):
    placed = dt.datetime(2026, 3, 8, 2, 30)  # an hour that New York skips
    rows = spark.createDataFrame([(placed, placed + dt.timedelta(hours=24, minutes=10), "pos", Decimal(1))],
                                 "placed_at timestamp_ntz, created_at timestamp_ntz, channel string, total decimal(18,4)")
    late = orders.late_entered_orders(rows).first()
    assert late.late_orders == 1 and late.max_delay_hours == pytest.approx(24 + 1 / 6)
    assert jobs.hourly_revenue(rows).first().window_start == dt.datetime(2026, 3, 8, 2)


def test_streams_read_tables_of_part_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="parts-")
    spark.read.parquet(f"{sf0001}/payments.parquet").repartition(3).write.parquet(f"{folder}/payments.parquet")
    landed = jobs.stream_payment_dedup(spark, folder)
    assert landed.count() == spark.read.parquet(f"{folder}/payments.parquet").select("id").distinct().count()


def test_short_histories_get_a_null_forecast(spark):
    filled = spark.createDataFrame([("new", dt.date(2026, 1, 1), 3)], "name string, month date, quantity long")
    row = seasonal_trend_backtest(filled, ["name"]).first()
    assert (row.actual, row.forecast) == (3, None)
