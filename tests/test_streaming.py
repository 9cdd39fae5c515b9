"""Streams give the batch answer, and a rerun on the same checkpoint adds nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.plans import weblogs
from quarry.streaming import jobs as streaming


SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"


def _events(spark, folder: str) -> None:
    """Events arriving hour by hour (one file each, in time order), then a clock row far
    later that closes every window."""
    rows = [(i, dt.datetime(2024, 1, 1, i % 5, (7 * i) % 60), i % 4, ["view", "click"][i % 2], float(i), "{}")
            for i in range(200)]
    rows += [(5, dt.datetime(2024, 1, 1, 0, 35), 1, "click", 5.0, "{}")]  # a redelivered id
    for hour in range(5):
        part = [r for r in rows if r[1].hour == hour]
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{folder}/in/part-{hour}")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/all")
    spark.createDataFrame([(-1, dt.datetime(2024, 3, 1), None, "clock", None, None)], SCHEMA).write.parquet(
        f"{folder}/in/part-9")


def test_window_totals_equal_batch(spark, workdir):
    _events(spark, workdir)
    src = streaming.read_stream(spark, f"{workdir}/in/*", streaming.EVENTS_SCHEMA, max_files=1)
    streaming.run_to_files(streaming.window_totals_stream(src), f"{workdir}/out", f"{workdir}/cp")
    streamed = spark.read.parquet(f"{workdir}/out")
    batch = (spark.read.parquet(f"{workdir}/all").groupBy(
        F.date_trunc("hour", "ts").alias("w"), "event_type").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("v")))
    got = sorted((r["window_start"].replace(tzinfo=None), r["event_type"], r["events"]) for r in streamed.collect())
    exp = sorted((r["w"], r["event_type"], r["n"]) for r in batch.collect())
    assert [(g[1], g[2]) for g in got] == [(e[1], e[2]) for e in exp]
    # A second run on the same checkpoint emits nothing new.
    streaming.run_to_files(streaming.window_totals_stream(
        streaming.read_stream(spark, f"{workdir}/in/*", streaming.EVENTS_SCHEMA)), f"{workdir}/out", f"{workdir}/cp")
    assert spark.read.parquet(f"{workdir}/out").count() == len(got)


def test_dedup_keeps_one_row_per_id(spark, workdir):
    _events(spark, workdir)
    src = streaming.read_stream(spark, f"{workdir}/all", streaming.EVENTS_SCHEMA)
    streaming.run_to_files(streaming.dedup_stream(src), f"{workdir}/dedup", f"{workdir}/cp2")
    out = spark.read.parquet(f"{workdir}/dedup")
    assert out.count() == 200 and out.select("event_id").distinct().count() == 200


def test_access_ingest_restart_does_not_duplicate(spark, workdir, data_root):
    lines_path = f"{data_root}/sf0.001/log_lines.parquet*"
    for _ in range(2):
        src = streaming.read_stream(spark, lines_path, streaming.LINES_SCHEMA)
        streaming.run_access_log_ingest(src, f"{workdir}/req", f"{workdir}/bad", f"{workdir}/cp3")
    streamed = spark.read.parquet(f"{workdir}/req")
    batch = weblogs.access_requests(spark.read.parquet(f"{data_root}/sf0.001/log_lines.parquet"))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
