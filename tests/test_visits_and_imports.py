"""Visits, URL parameters, text import, partition splits and the tables that jobs store
beside their result, on small tables made up for these tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.jobs import logs, retail, shop, tables as table_jobs, visits
from quarry.plans import authlogs, changes, tables
from quarry.sources.catalog import load_table
from quarry.streaming import jobs as streaming


def test_sessions_equal_a_plain_loop(spark):
    rng = random.Random(5)
    start = datetime(2024, 3, 1, 22, 0)
    rows = []
    for visitor in (("10.0.0.1", "a"), ("10.0.0.1", None), ("10.0.0.2", "a")):
        at = start
        for _ in range(150):
            at += timedelta(minutes=rng.choice([0, 1, 29, 30, 31, 45, 1500, 5000]))
            rows.append((*visitor, at, f"/{rng.randrange(4)}"))
    rows.append(("10.0.0.3", "a", None, "/"))
    expected = []
    for visitor in {r[:2] for r in rows}:
        last = None
        for _, _, at, url in sorted((r for r in rows if r[:2] == visitor and r[2]), key=lambda r: r[2]):
            if last is None or at - last > timedelta(minutes=30):
                expected.append([*visitor, at, at, 0, set()])
            last = expected[-1][3] = at
            expected[-1][4] += 1
            expected[-1][5].add(url)
    rng.shuffle(rows)
    found = visits.sessions(spark.createDataFrame(rows, "ip string, user_agent string, ts timestamp, url string")).collect()
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(str((*e[:5], len(e[5]))) for e in expected)


def test_url_parameters(spark):
    urls = ["/a?x=1&y=two+words&x=3", "/a?", "/b?flag&&q=%C3%BC=1?", "/c?bad=%zz", "/plain", None]
    found = visits.with_parameters(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert [(r["path"], r["parameters"]) for r in found] == [
        ("/a", {"x": "3", "y": "two words"}), ("/a", {}), ("/b", {"flag": "", "q": "ü=1?"}), ("/c", {"bad": "%zz"})]


def test_text_import_counts_and_keeps_failed_values(spark, workdir):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("price", T.DecimalType(12, 2)),
                           T.StructField("at", T.TimestampNTZType())])
    raw = spark.createDataFrame([("a", "12.50", "2024-01-02 03:04:05"), ("  ", "12,50", "02/01/2024 03:04:05"), ("", "", ""),
                                 ("b", " ", "2024-13-02 03:04:05")], "name string, price string, at string")
    report = {r["column_name"]: (r["row_count"], r["blank"], r["failed"], r["typed"])
              for r in tables.import_text(raw, schema, "offers", workdir).collect()}
    assert report == {"name": (4, 1, 0, 3), "price": (4, 1, 2, 1), "at": (4, 1, 2, 1)}
    failed = {(r["column_name"], r["raw_text"]) for r in spark.read.parquet(f"{workdir}/failed/offers").collect()}
    assert failed == {("price", "12,50"), ("price", " "), ("at", "02/01/2024 03:04:05"), ("at", "2024-13-02 03:04:05")}
    assert spark.read.parquet(f"{workdir}/offers").count() == 4


def test_partition_split_loses_no_order(spark, data_root, workdir):
    orders = load_table(spark, f"{data_root}/odd", "mkt_orders")
    rows = {(r["stage"], r["partition_name"]): r["row_count"]
            for r in table_jobs.orders_partition_split(spark, f"{data_root}/odd", workdir).collect()}
    assert set(rows) == {("created", "before_2022"), ("created", "future"), ("split", "before_2022"), ("split", "2022"), ("split", "future")}
    assert rows["created", "future"] == rows["split", "2022"] + rows["split", "future"]
    assert rows["created", "before_2022"] + rows["created", "future"] == orders.count()
    folders = tables.storage.latest_state(spark, f"{workdir}/current")["folders"].values()
    stored = tables.union_all([spark.read.schema(orders.schema).parquet(p).select(*orders.columns) for p in folders])
    assert stored.exceptAll(orders).count() == 0 and orders.exceptAll(stored).count() == 0


def test_jobs_store_counts_and_rejected_lines(spark, data_root, workdir):
    data_dir = f"{data_root}/odd"
    lines = load_table(spark, data_dir, "log_lines")
    logs.parse_auth_log(spark, data_dir, out_dir=f"{workdir}/auth")
    malformed = authlogs.malformed_auth_lines(lines).count()
    assert spark.read.parquet(f"{workdir}/auth/malformed").count() == malformed
    assert (spark.read.parquet(f"{workdir}/auth/malformed_counts").agg(F.sum("malformed_lines")).first()[0] or 0) == malformed
    kept = retail.retail_clean_lines(spark, data_dir, f"{workdir}/retail").count()
    counts = spark.read.parquet(f"{workdir}/retail/row_counts").first()
    assert (counts["raw_rows"], counts["kept_rows"]) == (load_table(spark, data_dir, "retail_lines").count(), kept)


def test_a_capture_is_stored_once(spark, workdir):
    rows = spark.createDataFrame([(1, 2, "p")], "seq long, op_code int, product_id string")
    for capture in ("monday", "monday", "tuesday"):
        assert changes.append_changes(spark, rows, f"{workdir}/history", capture).count() == 1
    assert spark.read.parquet(f"{workdir}/history").count() == 2


def test_curated_load_fills_a_table_that_was_empty(spark, workdir):
    orders = spark.createDataFrame([(f"o{i}", "") for i in range(40)], "order_id string, order_status string")
    for source, rows in ((orders.where("false"), 0), (orders, 40), (orders, 40)):
        report = tables.load_curated(spark, {"orders": source.repartition(5)}, workdir, {"orders": "order_id"}, 4, "refilled_")
        assert report.first()["rows_written"] == rows == spark.table("refilled_orders").count()
    assert len(tables.storage.data_file_sizes(spark, f"{workdir}/cur_orders")) <= 4


def test_last_windows_alert_and_a_failed_rename_stops_the_stream(spark, workdir, monkeypatch):
    # Made-up log lines: six failures in one hour, with nothing after them that could close it.
    lines = [("auth/h/a.log", i, f"Dec 31 23:5{i}:00 h sshd[1]: Failed password for root from 10.0.0.9 port 22 ssh2") for i in range(6)]
    spark.createDataFrame(lines, "log_file string, line_no long, line string").write.parquet(f"{workdir}/in/1")
    run = lambda: streaming.run_failed_login_alerts(streaming.read_stream(spark, f"{workdir}/in/*", streaming.LINES_SCHEMA, 1),
                                                    f"{workdir}/history", f"{workdir}/alerts", f"{workdir}/checkpoint")
    with monkeypatch.context() as broken:
        broken.setattr(streaming.storage, "rename", lambda *_: False)
        with pytest.raises(Exception, match="could not publish"):
            run()
    run()
    for _ in range(2):
        streaming.close_alerts(spark, f"{workdir}/history", f"{workdir}/alerts")
    assert [(r["ip"], r["failures"]) for r in streaming.read_alerts(spark, f"{workdir}/alerts").collect()] == [("10.0.0.9", 6)]


def test_conversion_takes_steps_in_order(spark):
    def visit(ip, *steps):
        return [(ip, None, datetime(2024, 3, 1, 23, 50) + timedelta(minutes=m), url) for m, url in steps]
    rows = (visit("a", (0, "/product/1?x=1"), (5, "/cart"), (5, "/checkout?y"))
            + visit("b", (0, "/cart"), (1, "/product/1"), (2, "/checkout"))
            + visit("c", (0, "/checkout"), (1, "/product/1"), (2, "/"), (3, "/cart"), (20, "/cart"), (21, "/checkout/x"))
            + visit("d", (0, "/products/"), (40, "/product/2")) + [("e", "z", None, "/cart")])
    hits = visits.session_hits(spark.createDataFrame(rows, "ip string, user_agent string, ts timestamp, url string"))
    assert {tuple(r)[1:5] for r in visits.conversion(hits).collect()} == {(4, 3, 2, 1), (1, 1, 0, 0)}


def test_reservations_leave_the_rest_of_the_stock(spark, workdir):
    lines = [(2, "c", "a", 4, "paid"), (1, "c", "a", 3, "paid"), (1, "c", "a", 3, "paid"), (3, "c", "a", 5, "paid"), (4, "c", "a", 1, "paid"), (1, "c", "b", 1, "paid"),
             (0, "c", "a", 9, "shipped"), (0, "c", "a", -9, "paid"), (5, "c", "lost", 1, "paid"), (6, "c", "minus", 1, "paid")]
    spark.createDataFrame(lines, "order_id long, customer_id string, sku string, quantity int, status string").write.parquet(f"{workdir}/shop_order_lines.parquet")
    stock = spark.createDataFrame([("a", 12), ("b", 1), ("minus", -2), ("idle", 5)], "sku string, stock int")
    stock.selectExpr("sku", "'n' AS name", "'c' AS category", "cast(1 AS decimal(12,2)) AS price", "stock").write.parquet(f"{workdir}/shop_products.parquet")
    found = {(r.order_id, r.sku): (r.requested, r.reserved, r.order_complete) for r in shop.shop_stock_reservation(spark, workdir, f"{workdir}/out").collect()}
    assert found == {(1, "a"): (6, 6, True), (1, "b"): (1, 1, True), (2, "a"): (4, 4, True), (3, "a"): (5, 2, False), (4, "a"): (1, 0, False),
                     (5, "lost"): (1, 0, False), (6, "minus"): (1, 0, False)}
    assert {r.sku: r.stock for r in tables.read_current(spark, f"{workdir}/out", "products").collect()} == {"a": 0, "b": 0, "minus": -2, "idle": 5}
