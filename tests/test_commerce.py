"""Recommendations, baskets, valuation, method choice and retention on small made-up tables with known answers."""

import itertools
import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from chandlery.operators import baskets, forecast, recommend, sales, stats, stock


@pytest.fixture(scope="module")
def purchases():
    r = random.Random(8)
    return {c: set(r.sample(range(1, 26), r.randint(1, 12))) for c in range(1, 61)}


def frame(spark, purchases):
    return spark.createDataFrame([(c, p) for c, own in purchases.items() for p in own], "customer_id long, product_id int")


def similarities(purchases):
    buyers = {p: {c for c, own in purchases.items() if p in own} for own in purchases.values() for p in own}
    return {(a, b): len(buyers[a] & buyers[b]) / math.sqrt(len(buyers[a]) * len(buyers[b])) for a in buyers for b in buyers if a != b}


def best(purchases, k):
    near, out = similarities(purchases), {}
    products = {a for a, _ in near}
    for c, own in purchases.items():
        scores = {j: sum(near[i, j] for i in own) for j in products - own}
        ranked = sorted((j for j in scores if scores[j] > 0), key=lambda j: (-round(scores[j], 6), j))
        out.update({(c, rank): (j, scores[j]) for rank, j in enumerate(ranked[:k], 1)})
    return out


@pytest.mark.parametrize("group_pairs, block_cells", [(10 ** 6, 10 ** 6), (40, 100)])
def test_recommendations_equal_the_plain_sum(spark, purchases, group_pairs, block_cells):
    pairs = frame(spark, purchases)
    got = recommend.customer_recommendations(pairs, recommend.item_similarity(pairs), 4, group_pairs, block_cells).collect()
    wanted = best(purchases, 4)
    assert {(r.customer_id, r["rank"]): r.product_id for r in got} == {key: j for key, (j, _) in wanted.items()}
    assert all(r.score == pytest.approx(wanted[r.customer_id, r["rank"]][1]) for r in got)


def test_customers_without_a_neighbour_get_nothing(spark):
    pairs = frame(spark, {1: {5}, 2: {6}})
    assert recommend.customer_recommendations(pairs, recommend.item_similarity(pairs)).count() == 0
    assert recommend.customer_recommendations(pairs.limit(0), recommend.item_similarity(pairs.limit(0))).count() == 0


def test_popular_products_leave_out_what_is_owned(spark):
    pairs = frame(spark, {1: {1, 2}, 2: {1, 2, 3}, 3: {2, 4}})
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    got = recommend.popular_recommendations(pairs, customers, 1).collect()
    assert sorted(map(tuple, got)) == [(1, 3), (2, 4)]


def test_backtest_counts_hits_and_ignores_test_purchases_when_recommending(spark):
    before = frame(spark, {1: {1}, 2: {2}, 3: {1}})
    seen = []

    def fixed(pairs, customers):
        seen.append(sorted(map(tuple, pairs.collect())))
        return spark.createDataFrame([(1, 2), (1, 3), (2, 9)], "customer_id long, product_id int")

    def nothing(pairs, customers):
        return pairs.limit(0)

    after = frame(spark, {1: {1, 2, 4}, 2: {3}, 3: {1}, 4: {1}})  # 3 buys nothing new, 4 is new
    rows = recommend.recommendation_backtest(before, after, {"fixed": fixed, "nothing": nothing}).collect()
    assert [tuple(r) for r in rows] == [("fixed", 2, 3, 3, 1, 1, 0.5, 1 / 3, 1 / 3), ("nothing", 2, 3, 0, 0, 0, 0.0, None, 0.0)]
    recommend.recommendation_backtest(before, frame(spark, {1: {7}}), {"fixed": fixed})
    assert seen[0] == seen[1] == [(1, 1), (2, 2), (3, 1)]


@pytest.mark.parametrize("least", [0.05, 0.07, 0.25])
def test_basket_rules_equal_counting_all_sets(spark, least):
    r = random.Random(5)
    orders = [{i for i in range(1, 7) if r.random() < (0.9 if i < 4 else 0.3)} for _ in range(100)]
    orders = [o for o in orders if o]
    lines = [(k, i) for k, o in enumerate(orders) for i in o for _ in range(r.randint(1, 2))]
    found = {}
    for size in range(1, 7):
        for s in itertools.combinations(range(1, 7), size):
            found[s] = sum(set(s) <= o for o in orders)
    n, wanted = len(orders), {}
    for s, count in found.items():
        if len(s) > 1 and count / n >= least:
            for i in s:
                rest = tuple(j for j in s if j != i)
                wanted[",".join(map(str, rest)), i] = (count, count / n, count / found[rest], count / found[rest] / (found[i,] / n))
    got = baskets.basket_rules(spark.createDataFrame(lines, "o long, c int"), "o", "c", least).collect()
    assert any(a.count(",") for a, _ in wanted) and len(got) == len(wanted)
    for row in got:
        assert tuple(row)[2:] == pytest.approx(wanted[row.antecedent, row.consequent])


def test_stock_is_counted_from_the_latest_record(spark):
    t = [datetime(2026, 1, d) for d in range(1, 10)]
    levels = spark.createDataFrame([
        (1, 1, Decimal(10), t[2], 1), (1, 1, Decimal(20), t[4], 2), (1, 1, Decimal(30), t[4], 3), (1, 1, None, t[8], 4), (1, 1, Decimal(9), None, 5),
        (2, 1, Decimal(5), t[0], 6), (None, 1, Decimal(5), t[0], 7)],
        "product_variant_id int, location_id int, quantity decimal(18,4), counted_at timestamp_ntz, export_id long")
    movements = spark.createDataFrame([
        (1, 1, Decimal(-1), t[3]), (1, 1, Decimal(-2), t[4]), (1, 1, Decimal("-4.5"), t[5]),  # only the last is after the count
        (3, 1, Decimal(-7), t[0]), (3, 2, Decimal(8), t[0]), (9, 1, Decimal(100), t[0])],
        "product_variant_id int, location_id int, quantity decimal(18,4), occurred_at timestamp_ntz")
    variants = spark.createDataFrame([(1, 1, Decimal("2.5")), (2, 1, Decimal(1)), (3, 2, Decimal("0.0001"))], "id int, product_id int, cost_price decimal(18,4)")
    products = spark.createDataFrame([(1, 7), (2, 8)], "id int, category_id int")
    categories = spark.createDataFrame([(7, "Rope"), (8, "Sails")], "id int, name string")
    places = spark.createDataFrame([(1, "Quay")], "id int, name string")
    got = stock.stock_valuation(levels, movements, variants, products, categories, places).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, "Quay", 7, "Rope", 2, 0, Decimal("30.5"), Decimal("68.75")), (1, "Quay", 8, "Sails", 1, 1, Decimal(-7), Decimal("-0.0007")),
        (2, None, 8, "Sails", 1, 1, Decimal(8), Decimal("0.0008"))], key=str)


def test_the_method_with_the_smaller_past_error_is_chosen(spark):
    months = [date(2024 + k // 12, k % 12 + 1, 1) for k in range(24)]
    series = [("season", m, 100 if m.month == 1 else 10) for m in months] + [("flat", m, 5) for m in months]
    series += [("late", m, 10 * k) for k, m in enumerate(months[-13:], 1)] + [("new", months[-2], 4)]
    got = {r.name: r for r in forecast.select_method(
        spark.createDataFrame(series, "name string, month date, quantity long"), ["name"], "2026-01-01").collect()}
    assert tuple(got["season"])[1:] == (12, pytest.approx((90 + 3 * 30) / 12), 0.0, "last_year", date(2026, 1, 1), 100.0)
    assert tuple(got["flat"])[1:] == (12, 0.0, 0.0, "moving_average", date(2026, 1, 1), 5.0)
    assert tuple(got["late"])[1:] == (1, 20.0, 120.0, "moving_average", date(2026, 1, 1), 120.0)
    assert tuple(got["new"])[1:] == (0, None, None, "moving_average", date(2026, 1, 1), None)


def test_retention_of_cohorts(spark):
    rows = [(1, 10, datetime(2026, 1, 5)), (1, 5, datetime(2026, 1, 6)), (2, 7, datetime(2026, 1, 31)), (1, 1, datetime(2026, 3, 1)),
            (3, 4, datetime(2026, 3, 9)), (3, 4, datetime(2026, 4, 30))]
    orders = spark.createDataFrame([(c, Decimal(x), t) for c, x, t in rows], "customer_id long, total decimal(18,4), placed_at timestamp_ntz")
    got = sorted(map(tuple, sales.customer_retention_cohorts(orders).collect()))
    jan, mar = date(2026, 1, 1), date(2026, 3, 1)
    assert got == [(jan, 0, 2, 2, 1.0, 22), (jan, 1, 2, 0, 0.0, 0), (jan, 2, 2, 1, 0.5, 1), (jan, 3, 2, 0, 0.0, 0),
                   (mar, 0, 1, 1, 1.0, 4), (mar, 1, 1, 1, 1.0, 4)]


def test_order_values_interpolate_between_ranks(spark):
    june, july = date(2026, 6, 1), date(2026, 7, 1)
    rows = [(june, "pos", Decimal(x)) for x in (40, 10, 80, 20)] + [(june, "web", Decimal(7)), (july, "pos", Decimal(5)), (july, "pos", Decimal(5))]
    got = stats.order_value_distribution(spark.createDataFrame(rows, "month date, channel string, total decimal(18,4)")).collect()
    assert got[0].asDict().keys() == {"month", "channel", "orders", "min_total", "p25_total", "median_total", "p75_total", "p95_total",
                                      "p99_total", "max_total"}
    figures = {(r.month, r.channel): tuple(r)[2:] for r in got}
    assert figures[june, "pos"] == pytest.approx((4, 10, 17.5, 30, 50, 74, 78.8, 80))
    assert figures[june, "web"] == (1, *[7.0] * 7) and figures[july, "pos"] == (2, *[5.0] * 7)
