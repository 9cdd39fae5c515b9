"""Reports without reference SQL against plain Python over the copy of the tables with nulls
and repeats, and neighbours, sessions and streams on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.jobs import marketplace, shop
from quarry.operators.ordering import with_neighbours
from quarry.plans.marketplace_checks import TABLE_KEYS
from quarry.plans.tables import read_current
from quarry.sources.catalog import MARKETPLACE_TABLES, load_table
from quarry.streaming import jobs as streaming


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return {name: load_table(spark, f"{data_root}/odd", name).collect() for name in MARKETPLACE_TABLES}


def test_profile_counts_every_column(spark, data_root, tables):
    found = {(r.table_name, r.column_name): r for r in marketplace.marketplace_profile(spark, f"{data_root}/odd").collect()}
    assert len(found) == sum(len(rows[0]) for rows in tables.values())
    for (table, column), r in found.items():
        values = [row[column] for row in tables[table]]
        nulls = values.count(None)
        assert (r.null_count, r.distinct_count) == (nulls, len(set(values) - {None})), (table, column)
        assert r.null_percent == pytest.approx(100 * nulls / len(values))


def test_constraint_check_counts_every_violation(spark, data_root, tables):
    found = {(r.table_name, r.rule): r.violations for r in marketplace.marketplace_constraint_check(spark, f"{data_root}/odd").collect()}
    expected = {}
    for name, rows in tables.items():
        keys = [tuple(row[c] for c in TABLE_KEYS[name]) for row in rows]
        whole = Counter(k for k in keys if None not in k)
        expected[name, "key_null"] = len(keys) - whole.total()
        expected[name, "key_duplicate"] = whole.total() - len(whole)
    count = lambda name, broken: sum(1 for row in tables[name] if broken(row))
    below = lambda column: lambda row: row[column] is not None and row[column] < 0
    expected["mkt_reviews", "score_1_to_5"] = count("mkt_reviews", lambda r: r.review_score not in (1, 2, 3, 4, 5))
    expected["mkt_order_items", "price_negative"] = count("mkt_order_items", below("price"))
    expected["mkt_order_items", "freight_negative"] = count("mkt_order_items", below("freight_value"))
    expected["mkt_payments", "value_negative"] = count("mkt_payments", below("payment_value"))
    expected["mkt_orders", "delivered_before_purchase"] = count("mkt_orders", lambda r: None not in (
        r.order_delivered_customer_date, r.order_purchase_timestamp) and r.order_delivered_customer_date < r.order_purchase_timestamp)
    assert found == expected


def test_restock_raises_low_stocks_and_records_them(spark, workdir):
    stocks = {"a": 3, "b": 19, "c": 20, "d": 0, "e": None, "f": -2}
    rows = spark.createDataFrame([(sku, "n", "c", stock) for sku, stock in stocks.items()], "sku string, name string, category string, stock int")
    rows.withColumn("price", F.lit("1.00").cast("decimal(12,2)")).write.parquet(f"{workdir}/shop_products.parquet")
    new = {r.sku: (r.previous_stock, r.stock) for r in shop.shop_restock(spark, workdir, out_dir=f"{workdir}/out").collect()}
    assert new == {"a": (3, 13), "b": (19, 29), "c": (20, 20), "d": (0, 10), "e": (None, None), "f": (-2, 8)}
    audit = {tuple(r) for r in read_current(spark, f"{workdir}/out", "stock_audit").collect()}
    assert audit == {("a", 3, 13), ("b", 19, 29), ("d", 0, 10), ("f", -2, 8)}


def test_neighbours_cross_the_borders_of_ranges(spark):
    rng = random.Random(6)
    values = rng.sample(range(10_000), 700)
    rows = spark.createDataFrame([(v, v % 7) for v in values], "v long, w long").repartition(6)
    found = with_neighbours(rows, [F.col("v").asc()], ["v", "w"], "place").orderBy("v").collect()
    values.sort()
    near = lambda i: (values[i], values[i] % 7) if 0 <= i < len(values) else None
    assert [(r.v, r.place, r.previous and tuple(r.previous), r.next and tuple(r.next)) for r in found] == [
        (v, i + 1, near(i - 1), near(i + 1)) for i, v in enumerate(values)]
    assert with_neighbours(rows.limit(0), [F.col("v").asc()], ["v"], "place").count() == 0


def test_event_state_forgets_old_ids(spark, workdir):
    """Ten files of one day each, with events up to a day out of order and redelivered within
    a day: every id comes out once, and the state never holds more than a few days."""
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
    rng = random.Random(1)
    start = dt.datetime(2024, 1, 1)
    for day in range(10):
        rows = [(100 * day + i, start + dt.timedelta(days=day, minutes=14 * i)) for i in range(100)]
        again = [(event, ts + dt.timedelta(hours=rng.randint(0, 10))) for event, ts in rows[:60]]
        late = [(1000 + 100 * day + i, start + dt.timedelta(days=day, minutes=-rng.randint(0, 10))) for i in range(5)]
        both = [(event, ts, 1, "view", 1.0, "{}") for event, ts in rows + again + late]
        rng.shuffle(both)
        spark.createDataFrame(both, schema).coalesce(1).write.parquet(f"{workdir}/in/day-{day}")
    source = streaming.read_stream(spark, f"{workdir}/in/*", streaming.EVENTS_SCHEMA, max_files=1)
    query = (streaming.dedup_stream(source).writeStream.format("parquet").option("path", f"{workdir}/out")
             .option("checkpointLocation", f"{workdir}/state").trigger(availableNow=True).start())
    query.awaitTermination()
    out = spark.read.parquet(f"{workdir}/out")
    assert out.count() == out.select("event_id").distinct().count() == 1050
    held = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert len(held) >= 10 and max(held) <= 400
