"""Merges and streams: equal to their batch counterparts, and safe to rerun or replay."""

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from chandlery.operators.stock import stock_on_hand
from chandlery.plans import merges, sales
from chandlery.sources.upsert import MergeTable, UpsertTable
from chandlery.streaming import jobs
from tests.oracle import assert_same_rows, plan_sql


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_merge_resumes_and_replays_without_change(spark, sf0001):
    root = tempfile.mkdtemp(prefix="merge-")
    first = merges.orders_incremental_merge(spark, sf0001, root=root)
    again = merges.orders_incremental_merge(spark, sf0001, root=root)
    assert _same(first, again)
    assert _same(first, sales.current_orders(spark, sf0001, publish_result=False))
    target = UpsertTable(spark, root, "orders")
    days = spark.read.parquet(f"{sf0001}/sale_orders.parquet").selectExpr("string(date(updated_at)) d").distinct().collect()
    assert target.batches() == {r.d for r in days}
    replay = target.upsert(spark.read.parquet(f"{sf0001}/sale_orders.parquet"), "0000-00-00")
    assert _same(replay, first)


def test_customer_snapshot_matches_sql(spark, sf001):
    df = merges.customer_current_snapshot(spark, sf001)
    assert assert_same_rows(df, sf001, plan_sql("customer_current_snapshot")) > 0


def test_stream_upsert_restart_changes_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-")
    first = jobs.stream_orders_upsert(spark, sf0001, root=root)
    again = jobs.stream_orders_upsert(spark, sf0001, root=root)
    assert _same(first, again)
    assert _same(first, sales.current_orders(spark, sf0001, publish_result=False))


def test_stream_stock_balance_equals_batch(spark, sf0001):
    got = jobs.stream_stock_balance(spark, sf0001)
    assert _same(got, stock_on_hand(spark.read.parquet(f"{sf0001}/stock_movements.parquet")))


def test_stream_payments_one_row_per_id(spark, sf0001):
    got = jobs.stream_payment_dedup(spark, sf0001)
    raw = spark.read.parquet(f"{sf0001}/payments.parquet")
    assert got.count() == raw.select("id").distinct().count()
    assert _same(got, raw.distinct())


def test_stream_hourly_revenue_equals_batch(spark, sf0001):
    got = jobs.stream_hourly_channel_revenue(spark, sf0001)
    assert _same(got, jobs.hourly_revenue(sales.current_orders(spark, sf0001, publish_result=False)))


def _files(table):
    return set(table.current().inputFiles())


def test_a_batch_leaves_the_other_parts_alone(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "t", parts=8)
    schema = "id long, updated_at int, v string"
    table.upsert(spark.createDataFrame([(k, 1, "old") for k in range(200)], schema), "a")
    before = _files(table)
    table.upsert(spark.createDataFrame([(7, 2, "new"), (7, 1, "old")], schema), "b", "c")
    written = spark.read.parquet(*_files(table) - before)
    assert before < _files(table) and written.select("_part").distinct().count() == 1 and written.count() < 60
    assert {(r.id, r.v) for r in table.current().collect()} == {(k, "new" if k == 7 else "old") for k in range(200)}
    assert (table.progress(), table.batches()) == ("c", {"a", "b", "c"})


def test_an_upsert_writes_only_its_own_rows_until_additions_are_many(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "t", parts=1, additions=2)
    schema = "id long, updated_at int, v string"
    table.upsert(spark.createDataFrame([(k, 1, "old") for k in range(100)], schema), "0")
    written = []
    for n in range(1, 5):
        before = _files(table)
        table.upsert(spark.createDataFrame([(7, n + 1, f"new {n}"), (8, 0, "late")], schema), str(n))
        written.append(spark.read.parquet(*_files(table) - before).count())
        assert {(r.id, r.v) for r in table.current().collect()} == {(k, f"new {n}" if k == 7 else "old") for k in range(100)}
    assert written == [2, 2, 100, 2]


def test_appending_keeps_landed_files_and_skips_known_rows_and_batches(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "t", parts=2)
    schema = "id long, updated_at int"
    table.append(spark.createDataFrame([(1, 1), (1, 1), (2, 1)], schema), "a")
    before = _files(table)
    table.append(spark.createDataFrame([(2, 1), (3, 1)], schema), "b")
    table.append(spark.createDataFrame([(9, 9)], schema), "b")
    assert before < _files(table) and sorted(r.id for r in table.current().collect()) == [1, 2, 3]


def test_a_merge_may_empty_the_table(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "t", ["k"])
    rows = spark.createDataFrame([(1, 2)], "k long, n long")
    table.merge(rows, "a")
    table.merge(rows, "b", lambda old, new: old.limit(0))
    assert table.current().count() == 0 and table.current().columns == ["k", "n"]


def test_daily_sales_equal_the_aggregate_and_touch_only_their_days(spark, sf0001, tmp_path):
    root = str(tmp_path)
    got = merges.daily_sales_upkeep(spark, sf0001, root=root)
    files = set(got.inputFiles())
    orders = sales.current_orders(spark, sf0001, publish_result=False)
    wanted = orders.groupBy(F.to_date("placed_at").alias("day"), "location_id", F.lower(F.trim("status")).alias("status")).agg(
        F.count("*").alias("orders"), F.sum("total").cast("decimal(38,4)").alias("revenue"))
    assert _same(got.drop("last_batch"), wanted)
    raw = spark.read.parquet(f"{sf0001}/sale_orders.parquet")
    late = raw.where("updated_at >= '2026-04-01'")
    latest = (late.join(raw.select("id", F.col("placed_at").alias("other")), "id").select("updated_at", F.explode(F.array("placed_at", "other")).alias("p"))
              .groupBy(F.to_date("p").alias("day")).agg(F.max(F.trunc("updated_at", "month")).alias("last_batch")))
    assert _same(got.select("day", "last_batch").distinct(), wanted.select("day").distinct().join(latest, "day", "left"))
    assert set(merges.daily_sales_upkeep(spark, sf0001, root=root).inputFiles()) == files


def test_only_orders_behind_the_watermark_raise_an_alert(spark, tmp_path):
    schema = "id long, channel string, location_id int, placed_at timestamp_ntz, created_at timestamp_ntz"
    day = datetime(2026, 1, 5)
    path, seen = tmp_path / "sale_orders.parquet", set()
    for k, hours in enumerate([[10.1, 9], [15.0], [10.5, 13.9, 14.5, 16]]):
        rows = [(10 * k + n, " POS", 1, day + timedelta(hours=h), day) for n, h in enumerate(hours)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(path))
        for file in set(path.glob("*.parquet")) - seen:
            os.utime(file, (1e9 + k, 1e9 + k))  # files stream in by their age
            seen.add(file)
    alerts = jobs.stream_late_order_alerts(spark, str(tmp_path), "1 hour", str(tmp_path / "out")).orderBy("id").collect()
    # When the last file came, the watermark stood at 14:00: the hours from 10 and from 13 are closed, that from 14 is not.
    assert [(r.id, r.channel, r.window_end.hour, r.watermark.hour) for r in alerts] == [(20, "pos", 11, 14), (21, "pos", 14, 14)]


def test_files_delivered_together_do_not_make_each_other_late(spark, tmp_path):
    schema = "id long, channel string, location_id int, placed_at timestamp_ntz, created_at timestamp_ntz"
    day = datetime(2026, 1, 5)
    for k, hours in enumerate([[10.1, 9], [15.0, 12.0], [16, 10.5, 13.9, 14.5]]):
        for n, h in enumerate(hours):
            row = (10 * k + n, "pos", 1, day + timedelta(hours=h), day)
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "sale_orders.parquet"))
        alerts = jobs.stream_late_order_alerts(spark, str(tmp_path), root=str(tmp_path / "out"), max_files=None)
    assert sorted((r.id, r.window_end.hour, r.watermark.hour) for r in alerts.collect()) == [(21, 11, 14), (22, 14, 14)]
