"""A store with six orders, small enough to work out every report by hand."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from chandlery.operators import quality
from chandlery.operators import orders as order_ops
from chandlery.operators import recommend as recommend_ops
from chandlery.plans import forecast, sales
from chandlery.plans import quality as quality_jobs

MONEY = "decimal(18,4)"
TABLES = {
    "categories": ("id int, name string", [(1, "Ropes"), (2, "Anchors"), (3, "Paints")]),
    "products": ("id int, name string, category_id int", [(10, "Rope", 1), (20, "Anchor", 2), (30, "Paint", 3), (31, "Paint", 3)]),
    "product_variants": ("id int, product_id int", [(100, 10), (101, 10), (200, 20), (300, 30), (310, 31)]),
    "customer_accounts": ("id long, email string", [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (5, "e")]),
    "sale_orders": (f"id long, customer_id long, channel string, status string, location_id int, total {MONEY}, "
                    "placed_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz", [
        (1, 1, " POS", "new", 7, D("100"), datetime(2026, 1, 5, 10), datetime(2026, 1, 5, 10), datetime(2026, 1, 5, 10)),
        (1, 1, " POS", "paid", 7, D("110"), datetime(2026, 1, 5, 10), datetime(2026, 1, 5, 10), datetime(2026, 1, 6)),
        (2, 1, "pos", "paid", 7, D("50"), datetime(2026, 1, 12, 9), datetime(2026, 1, 12, 9), datetime(2026, 1, 12, 9)),
        (3, 2, "online", "paid", 7, D("200.01"), datetime(2026, 1, 6), datetime(2026, 1, 6), datetime(2026, 1, 6)),
        (4, 2, "POS", "paid", 7, D("30"), datetime(2026, 2, 1), datetime(2026, 2, 1), datetime(2026, 2, 1)),
        (5, 3, "pos", "paid", 7, D("40"), datetime(2026, 1, 13), datetime(2026, 1, 13), datetime(2026, 1, 13)),
        (6, 4, "online", "paid", 7, D("999"), datetime(2026, 1, 20), datetime(2026, 1, 20), datetime(2026, 1, 20))]),
    # Line 2 is stored twice; line 7 names no known variant, line 8 no known order.
    "order_lines": (f"id long, order_id long, product_variant_id int, quantity int, unit_price {MONEY}, line_total {MONEY}", [
        (i, order, variant, n, D(1), D(n)) for i, order, variant, n in [
            (1, 1, 100, 2), (2, 1, 200, 1), (2, 1, 200, 1), (3, 2, 101, 3), (4, 3, 300, 5), (5, 3, 200, 1), (6, 4, 310, 4),
            (7, 4, 999, 1), (8, 9, 100, 1), (9, 6, 100, 100)]]),
}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("store")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_sold_lines_need_a_known_order_and_variant(spark, store):
    sold = sales.sales_lines(spark, store)
    assert rows(sold.select("line_id", "customer_id", "channel", "status", "product_id", "category_name", "quantity"), "line_id") == [
        (1, 1, "pos", "paid", 10, "Ropes", 2), (2, 1, "pos", "paid", 20, "Anchors", 1), (3, 1, "pos", "paid", 10, "Ropes", 3),
        (4, 2, "online", "paid", 30, "Paints", 5), (5, 2, "online", "paid", 20, "Anchors", 1), (6, 2, "pos", "paid", 31, "Paints", 4),
        (9, 4, "online", "paid", 10, "Ropes", 100)]


def test_customers_loyalty_and_their_category(spark, store):
    assert rows(sales.customer_metrics(spark, store), "customer_id") == [  # customer 3 bought nothing that is known
        (1, D("160"), 2, D("80.00"), 2), (2, D("230.01"), 2, D("115.01"), 2), (4, D("999"), 1, D("999.00"), 1)]
    loyal = sales.loyal_customers(spark, store, min_categories=2, k=2)
    assert rows(loyal.select("rank", "customer_id", "avg_ticket")) == [(1, 2, D("115.01")), (2, 1, D("80.00"))]
    top = sales.loyal_cohort_top_category(spark, store, min_categories=2, cohort_size=2, k=2, publish_result=False)
    assert rows(top) == [(1, 3, "Paints", 9), (2, 1, "Ropes", 5)]


def test_headline_figures(spark, store):
    assert rows(sales.sales_kpis(spark, store)) == [(6, 5, 4, 4, D("1429.01"), D("238.17"))]


def test_calendar_and_weekdays_without_sales(spark, store):
    days = rows(sales.sales_calendar(spark, store), "date")
    assert len(days) == 28
    assert days[0] == (date(2026, 1, 5), 1, "Segunda", 2026, 1, False)
    assert days[-1] == (date(2026, 2, 1), 7, "Domingo", 2026, 2, True)
    weekdays = sales.weekday_store_sales(spark, store, publish_result=False)
    assert rows(weekdays.drop("weekday_name"), "rank") == [
        *[(day, 4, 0, D(0), D(0), None, day - 2) for day in (3, 4, 5, 6)],
        (7, 4, 1, D(30), D("7.50"), D(30), 5), (2, 4, 1, D(40), D(10), D(40), 6), (1, 4, 2, D(160), D(40), D(80), 7)]


def test_monthly_demand_of_shared_names(spark, store):
    january, february = date(2026, 1, 1), date(2026, 2, 1)
    demand = forecast.monthly_product_demand(spark, store)
    assert rows(demand, "product_name", "month") == [
        ("Anchor", january, 2), ("Paint", january, 5), ("Paint", february, 4), ("Rope", january, 105)]
    assert rows(forecast.monthly_product_demand(spark, store, before="2026-01-12"), "product_name") == [
        ("Anchor", january, 2), ("Paint", january, 5), ("Rope", january, 2)]
    named = forecast.named_product_forecast(spark, store, "Paint", window=1, test_months=("2026-02-01",), publish_result=False)
    assert [(r.forecast, r.actual) for r in named.collect()] == [(5.0, 4)]


def test_customers_are_widened_a_few_at_a_time(spark):
    pairs = spark.range(1000).selectExpr("id % 90 customer_id", "int(id % 70 + 5) product_id")
    wanted = {(r.customer_id, r.product_id) for r in pairs.collect()}
    matrix = recommend_ops.interaction_matrix(pairs, cells=500)
    assert matrix.columns == ["customer_id", *sorted(f"product_{p}" for p in range(5, 75))]
    found = matrix.collect()
    assert len(found) == 90 and {(r.customer_id, p) for r in found for p in range(5, 75) if r[f"product_{p}"] == 1} == wanted
    assert {v for r in found for v in r[1:]} == {0, 1}
    # No aggregate holds a value for every customer and product.
    assert "pivotfirst" not in matrix._jdf.queryExecution().toString()


def test_shared_names_and_orders_from_the_future(spark, store):
    names = quality_jobs.duplicate_product_names(spark, store)
    assert rows(names, "product_id") == [("Paint", 30, 2, 1, 5, datetime(2026, 1, 6), datetime(2026, 1, 6)),
                                         ("Paint", 31, 2, 1, 4, datetime(2026, 2, 1), datetime(2026, 2, 1))]
    late = order_ops.future_dated_orders(sales.current_orders(spark, store, publish_result=False), "2026-01-20 00:00:00")
    assert rows(late.select("order_id", "channel", "days_ahead"), "order_id") == [(4, "pos", 12), (6, "online", 0)]


def test_sizes_nulls_and_repeats(spark, store):
    tables = {name: spark.read.parquet(f"{store}/{name}.parquet") for name in ("customer_accounts", "order_lines")}
    assert rows(quality.table_volumes(tables), "table_name") == [("customer_accounts", 6, 5), ("order_lines", 10, 9), ("total", 16, 14)]
    assert rows(quality.exact_duplicate_rows(tables), "table_name") == [("customer_accounts", 6, 6, 0, 0), ("order_lines", 10, 9, 1, 1)]
    nulls = quality.null_audit(tables).where("null_count > 0")
    assert rows(nulls) == [("customer_accounts", "email", 6, 1, 1 / 6)]


def test_profile_of_raw_orders(spark):
    orders = spark.createDataFrame([(1, datetime(2026, 1, 5), D(10)), (2, datetime(2026, 1, 7), D(-4)), (3, None, None)],
                                   f"id long, placed_at timestamp_ntz, total {MONEY}")
    assert rows(quality.orders_profile(orders)) == [(3, 3, datetime(2026, 1, 5), datetime(2026, 1, 7), D(-4), D(10), 3.0, 1, 1, 2)]


def test_monthly_and_yearly_sales(spark, store):
    january, february = date(2026, 1, 1), date(2026, 2, 1)
    assert rows(sales.channel_ticket_by_month(spark, store), "month", "channel") == [
        (january, "online", 2, D("1199.01"), D("599.51")), (january, "pos", 3, D(200), D("66.67")), (february, "pos", 1, D(30), D(30))]
    assert rows(sales.category_sales_by_month(spark, store).drop("line_revenue"), "month", "category_id") == [
        (january, 1, "Ropes", 3, 3, 105), (january, 2, "Anchors", 2, 2, 2), (january, 3, "Paints", 1, 1, 5),
        (february, 3, "Paints", 1, 1, 4)]
    assert rows(sales.customer_acquisition_by_month(spark, store), "month") == [
        (january, 4, 4, 0, 5, D("1399.01")), (february, 1, 0, 1, 1, D(30))]
    daily = rows(sales.daily_channel_revenue(spark, store).where("orders > 0"), "date", "channel")
    assert [(str(day), channel, revenue) for day, channel, _, revenue in daily] == [
        ("2026-01-05", "pos", D(110)), ("2026-01-06", "online", D("200.01")), ("2026-01-12", "pos", D(50)),
        ("2026-01-13", "pos", D(40)), ("2026-01-20", "online", D(999)), ("2026-02-01", "pos", D(30))]
    assert sales.daily_channel_revenue(spark, store).count() == 28 * 2
