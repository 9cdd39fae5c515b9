"""Change capture round trips, history validation, status intervals and the table jobs'
rerun safety, on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.plans import changes, tables
from quarry.sources import storage

PRODUCTS = "product_id string, name string, price decimal(10,2), qty int"


def test_capture_then_apply_gives_new_snapshot(spark):
    old = spark.createDataFrame([("a", "A", 1.0, 1), ("b", "B", 2.0, None), ("c", "C", 3.0, 3)], PRODUCTS.replace(
        "decimal(10,2)", "double"))
    new = spark.createDataFrame([("a", "A", 1.0, 1), ("b", "B", 2.5, None), ("d", "D", 4.0, 4)], PRODUCTS.replace(
        "decimal(10,2)", "double"))
    history = changes.capture_changes(old, new, "product_id")
    rows = [(r["seq"], r["op_code"], r["product_id"]) for r in history.orderBy("seq").collect()]
    assert rows == [(1, 3, "b"), (2, 4, "b"), (3, 1, "c"), (4, 2, "d")]
    rebuilt = changes.apply_changes(old, history, "product_id")
    assert sorted(rebuilt.collect()) == sorted(new.collect())
    as_of_2 = changes.apply_changes(old, history, "product_id", as_of_seq=2)
    assert sorted(r["product_id"] for r in as_of_2.collect()) == ["a", "b", "c"]
    report = {r["rule"]: r["violations"] for r in changes.validate_changes(history).collect()}
    assert report == {"illegal_code": 0, "duplicate_seq": 0, "before_without_after": 0, "after_without_before": 0}


def test_validation_finds_faults(spark):
    history = spark.createDataFrame(
        [(1, 3, "b"), (2, 2, "d"), (2, 4, "e"), (5, 9, "x")], "seq long, op_code int, product_id string")
    report = {r["rule"]: r["violations"] for r in changes.validate_changes(history).collect()}
    assert report == {"illegal_code": 1, "duplicate_seq": 1, "before_without_after": 1, "after_without_before": 1}


ORDERS = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
          "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
          "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")


def _t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2023, 1, day, hour)


def _orders(spark):
    return spark.createDataFrame([
        ("o1", "c1", "delivered", _t(1), _t(1, 5), _t(2), _t(4), _t(5)),
        ("o2", "c2", "canceled", _t(3), _t(3, 1), None, None, _t(9)),
        ("o3", "c3", "created", _t(6), None, None, None, _t(9)),
    ], ORDERS)


def test_status_history_and_as_of(spark):
    hist = changes.status_history(_orders(spark))
    o2 = [(r["status"], r["valid_to"] is None) for r in hist.where("order_id = 'o2'").orderBy("valid_from").collect()]
    assert o2 == [("created", False), ("approved", False), ("canceled", True)]
    assert hist.where("order_id = 'o1'").count() == 4 and hist.where("order_id = 'o3'").count() == 1
    reviews = spark.createDataFrame([("r1", "o1", _t(3)), ("r2", "o1", dt.datetime(2022, 1, 1)), ("r3", "zz", _t(3))],
                                    "review_id string, order_id string, review_creation_date timestamp_ntz")
    got = {r["review_id"]: r["status_at_review"] for r in changes.status_as_of(reviews, hist).collect()}
    assert got == {"r1": "shipped", "r2": None, "r3": None}


def test_curated_load_is_rerun_safe(spark, workdir):
    src = {"mkt_sellers": spark.createDataFrame([("s1", "", "X"), ("s1", "c", "Y")],
                                                "seller_id string, seller_city string, seller_state string")}
    first = {r["table_name"]: r for r in tables.load_curated(spark, src, workdir).collect()}
    again = {r["table_name"]: r for r in tables.load_curated(spark, src, workdir).collect()}
    assert first["mkt_sellers"]["rows_written"] == 2 and again["mkt_sellers"]["rows_written"] == 2
    cities = sorted(r["seller_city"] or "" for r in spark.read.parquet(f"{workdir}/cur_mkt_sellers").collect())
    assert cities == ["", "c"] and spark.read.parquet(f"{workdir}/cur_mkt_sellers").where(
        F.col("seller_city").isNull()).count() == 1


def test_purge_cascades_and_keeps_orphans(spark):
    orders = _orders(spark)
    items = spark.createDataFrame([("o1", 1), ("o2", 1), ("o2", 2), ("zz", 1)], "order_id string, n int")
    kept = tables.purge_orders(orders, {"items": items})
    assert kept["mkt_orders"].count() == 2
    assert sorted(r["order_id"] for r in kept["items"].collect()) == ["o1", "zz"]


def test_incremental_copy_restart_copies_once(spark, workdir):
    orders = _orders(spark)
    target, state = f"{workdir}/target", f"{workdir}/state"
    for cutoff in ("2023-01-02 00:00:00", None, None):
        tables.incremental_copy(spark, orders, "order_purchase_timestamp", target, state, cutoff)
    got = sorted(r["order_id"] for r in tables.read_incremental_target(spark, target, orders.columns).collect())
    assert got == ["o1", "o2", "o3"]
    assert storage.latest_state(spark, state)["mark"].startswith("2023-01-06")


def test_merge_staged_upserts_and_quarantines(spark):
    orders = _orders(spark)
    staged = spark.createDataFrame([
        ("o3", "c3", "delivered", _t(6), None, None, _t(8), _t(9)),
        ("new-1", "c9", "created", _t(7), None, None, None, _t(9)),
        (None, "c9", "created", _t(7), None, None, None, _t(9)),
        ("bad", "c9", "lost", _t(7), None, None, None, _t(9))], ORDERS)
    merged, quarantine = tables.merge_staged(orders, staged, "order_id", ("delivered", "created", "canceled"))
    got = {r["order_id"]: r["order_status"] for r in merged.collect()}
    assert got == {"o1": "delivered", "o2": "canceled", "o3": "delivered", "new-1": "created"}
    assert sorted(r["reject_reason"] for r in quarantine.collect()) == ["null order_id", "unknown order_status"]


def test_month_partitions_and_retention(spark, workdir):
    rows = [(f"o{i}", "c", "delivered", dt.datetime(2021 + i % 3, 1 + i % 12, 1), None, None, None, _t(1))
            for i in range(30)]
    orders = spark.createDataFrame(rows, ORDERS)
    report = tables.write_month_partitions(spark, orders, f"{workdir}/orders", "orders_month_test", "2022-06")
    rows_out = report.collect()
    assert sum(r["rows_written"] for r in rows_out) == 30
    for r in rows_out:
        assert r["kept"] == (r["purchase_month"] >= "2022-06")
        assert r["rows_after"] == (r["rows_written"] if r["kept"] else 0)
    plan = tables.read_month_range(spark, "orders_month_test", "2023-01", "2023-03")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower()


def test_compaction_keeps_rows(spark, workdir):
    lines = spark.createDataFrame([(f"f{i % 3}", i, f"line {i}") for i in range(500)],
                                  "log_file string, line_no long, line string")
    path = tables.compact(spark, lines.repartition(20), 10_000, f"{workdir}/c", ["log_file", "line_no"], 4_000)
    back = spark.read.parquet(path)
    assert sorted(back.collect()) == sorted(lines.collect())
    assert len(storage.data_file_sizes(spark, path)) <= 3
