"""Jobs whose result plain SQL cannot state, checked by exact round trips and laws on the
small scale factor."""

from __future__ import annotations

from quarry.jobs import streams, tables
from quarry.sources.catalog import load_table


def test_ratings_conversion_round_trips(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = {r["format"]: r for r in tables.ratings_columnar_conversion(spark, data_dir).collect()}
    n = load_table(spark, data_dir, "movie_ratings").count()
    for fmt in ("csv", "parquet"):
        assert rows[fmt]["rows_written"] == n == rows[fmt]["rows_read_back"]
        assert rows[fmt]["missing_rows"] == 0 and rows[fmt]["extra_rows"] == 0 and rows[fmt]["bytes"] > 0


def test_database_export_reads_back_every_order(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    back = tables.orders_database_export(spark, data_dir)
    orders = load_table(spark, data_dir, "mkt_orders")
    assert back.dtypes == orders.dtypes
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0


def test_event_dedup_keeps_each_id_once(spark, data_root):
    data_dir = f"{data_root}/odd"
    out = streams.stream_event_dedup(spark, data_dir)
    events = load_table(spark, data_dir, "events")
    assert out.count() == events.select("event_id").distinct().count()
    assert out.groupBy("event_id").count().where("count > 1").count() == 0
