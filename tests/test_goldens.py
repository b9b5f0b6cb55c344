"""Recorded results and worked examples on small frames built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chandlery.functions import div_round_half_away
from chandlery.operators import forecast, recommend


def _series(spark, start, values, name="p"):
    rows, y, m = [], *map(int, start.split("-")[:2])
    for v in values:
        rows.append((name, dt.date(y, m, 1), v))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return spark.createDataFrame(rows, "product_name string, month date, quantity bigint")


def test_recorded_moving_average_backtest(spark):
    s = forecast.fill_gaps(_series(spark, "2025-10", [34, 60, 22, 79, 68, 60]), ["product_name"], "2026-03-01")
    bt = forecast.moving_average_backtest(s, ["product_name"])
    got = [round(r["forecast"], 2) for r in bt.orderBy("month").collect()]
    assert got == [38.67, 53.67, 56.33]
    acc = forecast.forecast_accuracy(bt, ["product_name"]).collect()[0]
    assert round(acc["mae"], 2) == 19.44 and acc["forecast_total"] == 149 and acc["actual_total"] == 207


def test_backtest_example_and_no_look_ahead(spark):
    base = [12, 30, 18, 45, 9, 0]
    bt = forecast.moving_average_backtest(_series(spark, "2025-10", base), ["product_name"])
    assert [r["forecast"] for r in bt.orderBy("month").collect()] == [20.0, 31.0, 24.0]
    acc = forecast.forecast_accuracy(bt, ["product_name"]).collect()[0]
    assert (round(acc["mae"], 3), acc["forecast_total"], acc["actual_total"]) == (23.667, 75, 54)
    changed = forecast.moving_average_backtest(_series(spark, "2025-10", base[:4] + [999, 0]), ["product_name"])
    assert [r["forecast"] for r in changed.orderBy("month").collect()][:2] == [20.0, 31.0]


def test_gaps_filled_and_short_history_is_null(spark):
    s = spark.createDataFrame([("p", dt.date(2026, 1, 1), 6), ("p", dt.date(2026, 4, 1), 3)],
                              "product_name string, month date, quantity bigint")
    filled = forecast.fill_gaps(s, ["product_name"]).orderBy("month").collect()
    assert [(r["quantity"], r["filled"]) for r in filled] == [(6, False), (0, True), (0, True), (3, False)]
    bt = forecast.moving_average_backtest(forecast.fill_gaps(s, ["product_name"]), ["product_name"],
                                          ("2026-01-01", "2026-02-01", "2026-03-01", "2026-04-01"))
    assert [r["forecast"] for r in bt.orderBy("month").collect()] == [None, None, None, 2.0]


@pytest.mark.parametrize("amount,n,expected", [
    ("815471.30", 20, "40773.57"), ("1087838.44", 26, "41839.94"), ("100.01", 2, "50.01"),
    ("150", 2, "75.00"), ("-0.05", 2, "-0.03"), ("0.0049", 1, "0.00"),
])
def test_ticket_rounds_half_away_from_zero(spark, amount, n, expected):
    df = spark.createDataFrame([(Decimal(amount), n)], "a decimal(38,4), n bigint")
    assert df.select(div_round_half_away("a", "n")).first()[0] == Decimal(expected)


def test_similarity_example_with_zero_padding(spark):
    buyers = {1: "abc", 2: "ab", 3: "c", 4: "d"}
    pairs = spark.createDataFrame([(c, p, f"item {p}") for p, cs in buyers.items() for c in cs],
                                  "customer_id string, product_id int, product_name string")
    sim = recommend.item_similarity(pairs)
    sym = {(r["product_id"], r["other_id"]): r["similarity"] for r in sim.collect()}
    assert all(abs(v - sym[(b, a)]) < 1e-12 for (a, b), v in sym.items())
    top = recommend.similar_products(sim, recommend.product_buyer_counts(pairs), k=3)
    got = [(r["other_id"], round(r["similarity"], 6)) for r in top.where("product_id = 1").orderBy("rank").collect()]
    assert got == [(2, 0.816497), (3, 0.57735), (4, 0.0)]
    assert top.where("product_id = 4").count() == 3
    assert top.where(F.col("product_id") == F.col("other_id")).count() == 0


def test_resolve_name_picks_most_buyers(spark):
    counts = spark.createDataFrame([(7, "x", 2), (9, "x", 5), (3, "y", 1)], "product_id int, product_name string, buyers bigint")
    got = {r["product_name"]: (r["product_id"], r["buyers"], r["candidates"])
           for r in recommend.resolve_product_name(counts).collect()}
    assert got == {"x": (9, 5, 2), "y": (3, 1, 1)}
