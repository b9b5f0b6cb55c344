"""Approximate reports stay within 5% of their exact counterparts."""

from pyspark.sql import functions as F

from chandlery.operators.recommend import approx_similar_products
from chandlery.plans import quality, sales


def _within(est: float, exact: float, rel: float = 0.05) -> bool:
    return abs(est - exact) <= rel * abs(exact) + 1e-9


def test_distinct_customers_estimate(spark, sf001):
    est = sales.approx_monthly_distinct_customers(spark, sf001)
    from chandlery.plans.context import Erp
    from chandlery.functions import code_value, month_start
    exact = (Erp(spark, sf001).orders
             .groupBy(month_start("placed_at").alias("month"), code_value("channel").alias("channel"))
             .agg(F.count_distinct("customer_id").alias("exact")))
    rows = est.join(exact, ["month", "channel"]).collect()
    assert rows and all(_within(r["customers_estimate"], r["exact"]) for r in rows)


def test_percentile_estimates(spark, sf001):
    est = {r["channel"]: r for r in sales.approx_order_value_percentiles(spark, sf001).collect()}
    exact = {r["channel"]: r for r in quality.order_value_statistics(spark, sf001).collect()}
    for ch, r in est.items():
        assert r["orders"] == exact[ch]["orders"]
        for a, b in (("p50", "median_total"), ("p95", "p95_total"), ("p99", "p99_total")):
            assert _within(r[a], exact[ch][b]), (ch, a, r[a], exact[ch][b])


def test_approx_similarity_finds_uneven_pairs(spark):
    # Product pairs of a niche product and a bestseller with eleven times its buyers, who include all of the niche's.
    pairs = spark.range(200 * 110).selectExpr("id as customer_id", "explode(if(id % 110 < 10, array(0, 1), array(0))) as side",
                                              "int(id / 110) * 2 + side as product_id")
    found = approx_similar_products(pairs.select("customer_id", "product_id"), min_similarity=0.3)
    assert found.where("product_id % 2 = 0 and other_id = product_id + 1").count() >= 0.93 * 200
