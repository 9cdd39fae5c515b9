"""Structured Streaming jobs.

Each ``*_stream`` function turns a streaming DataFrame into the transformed stream; each
``run_*`` function starts the query against file sinks with a checkpoint, processes what
is available (``availableNow``) and returns when done, so a scheduler can rerun it and
a restart resumes from the checkpoint without losing or repeating rows.

Windowed results use append mode: a window is emitted once, when the watermark (latest
event time seen minus the allowed delay) passes its end. Windows still open when the
input pauses stay in the state store and are emitted by a later run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import ntz_as_utc
from quarry.functions.logformat import FAILED_PASSWORD, parse_access_lines, parse_auth_lines, unwrap_repeated
from quarry.plans.weblogs import ACCESS_COLUMNS
from quarry.sources import storage
from quarry.sources.catalog import SCHEMAS

LINES_SCHEMA = SCHEMAS["log_lines"]
EVENTS_SCHEMA = SCHEMAS["events"]


def read_stream(spark: SparkSession, path_glob: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path_glob`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path_glob)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- access-log ingest

def access_log_stream(lines: DataFrame) -> DataFrame:
    """Classified access lines (auth lines are ignored)."""
    access = lines.where(F.col("log_file").startswith("access/"))
    return parse_access_lines(access)


def run_access_log_ingest(lines: DataFrame, requests_path: str, quarantine_path: str,
                          checkpoint: str) -> None:
    """Accepted requests to a Parquet file sink, rejected lines to a quarantine sink.

    Each sink is a file sink with its own checkpoint: its commit log makes every batch
    land exactly once, so a restart after a stop neither loses nor repeats rows."""
    classified = access_log_stream(lines)
    accepted = classified.where("accepted").select(*ACCESS_COLUMNS)
    rejected = classified.where(~F.col("blank") & ~F.col("accepted")).select("log_file", "line_no", "line")
    q1 = (accepted.writeStream.format("parquet").option("path", requests_path)
          .option("checkpointLocation", f"{checkpoint}/requests").trigger(availableNow=True).start())
    q2 = (rejected.writeStream.format("parquet").option("path", quarantine_path)
          .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start())
    _run(q1)
    _run(q2)


# ---------------------------------------------------------------- event de-duplication

def event_time(events: DataFrame) -> DataFrame:
    """Zoneless ``ts`` read as a UTC instant (the watermark needs an instant)."""
    return events.withColumn("ts", ntz_as_utc("ts"))


def dedup_stream(events: DataFrame, delay: str = "1 day") -> DataFrame:
    """Drop redelivered events by id; state for an id is kept only until the watermark
    passes its first delivery by ``delay``, so state stays bounded."""
    return (event_time(events).withWatermark("ts", delay).dropDuplicatesWithinWatermark(["event_id"])
            .select("event_id", "ts", "user_id", "event_type", "value", "props"))


def run_to_files(stream: DataFrame, path: str, checkpoint: str, mode: str = "append") -> None:
    """Run a stream into a Parquet file sink until the available input is processed."""
    _run(stream.writeStream.format("parquet").outputMode(mode).option("path", path)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ---------------------------------------------------------------- windowed totals

def window_totals_stream(events: DataFrame, size: str = "1 hour", delay: str = "10 minutes") -> DataFrame:
    """Tumbling event-time totals per event type, each window emitted once when closed."""
    timed = event_time(events).withWatermark("ts", delay)
    return (timed.groupBy(F.window("ts", size), "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("value").alias("total_value"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "event_type", "events", "total_value"))


# ---------------------------------------------------------------- failed-login alerts

def auth_event_time(stamp: F.Column, year: int) -> F.Column:
    """Syslog stamps carry no year or zone: read them in ``year``, as UTC."""
    return F.try_to_timestamp(F.concat(F.lit(f"{year} "), stamp, F.lit(" +0000")),
                              F.lit("yyyy MMM d HH:mm:ss Z"))


def failure_stream(lines: DataFrame, year: int = 2024, delay: str = "10 minutes") -> DataFrame:
    """Failed-password events of auth lines with their event time.

    The watermark is set on all parsed auth lines before the failure filter, so any
    line (not only failures) moves event time forward."""
    auth = parse_auth_lines(lines.where(F.col("log_file").startswith("auth/"))).where("matched")
    timed = auth.withColumn("event_time", auth_event_time(F.col("stamp"), year)).where(
        F.col("event_time").isNotNull()).withWatermark("event_time", delay)
    inner = unwrap_repeated(F.col("message"))
    failures = timed.select("log_file", "line_no", "event_time", inner.alias("m")).where(
        F.col("m").rlike(FAILED_PASSWORD))
    return failures.select("log_file", "line_no", "event_time",
                           F.regexp_extract("m", FAILED_PASSWORD, 2).alias("username"),
                           F.regexp_extract("m", FAILED_PASSWORD, 3).alias("ip"))


def alert_stream(failures: DataFrame, threshold: int = 5, size: str = "1 hour") -> DataFrame:
    """Per tumbling window and address, failures reaching ``threshold``."""
    counts = (failures.groupBy(F.window("event_time", size), "ip")
              .agg(F.count(F.lit(1)).alias("failures")))
    return counts.where(F.col("failures") >= threshold).select(
        F.col("window.start").alias("window_start"), "ip", "failures")


def run_failed_login_alerts(lines: DataFrame, history_path: str, alerts_path: str, checkpoint: str,
                            threshold: int = 5, year: int = 2024) -> None:
    """Append every failure event to a history table and each alert, once, to an alert
    table. Alerts are written per micro-batch into a folder named by the batch id, first
    under a temporary name and then renamed, so a replayed batch after a restart finds
    its folder and writes nothing twice."""
    failures = failure_stream(lines, year)
    q1 = (failures.writeStream.format("parquet").option("path", history_path)
          .option("checkpointLocation", f"{checkpoint}/history").trigger(availableNow=True).start())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{alerts_path}/batch={batch_id}"
        if storage.exists(spark, target):
            return
        staging = f"{alerts_path}/_tmp-{batch_id}-{uuid.uuid4().hex[:8]}"
        batch.write.mode("errorifexists").parquet(staging)
        if not storage.rename(spark, staging, target):
            # The stream stops here and repeats the batch when it is started again.
            raise RuntimeError(f"could not publish {target}")

    q2 = (alert_stream(failure_stream(lines, year), threshold).writeStream.outputMode("append")
          .foreachBatch(write_batch).option("checkpointLocation", f"{checkpoint}/alerts")
          .trigger(availableNow=True).start())
    _run(q1)
    _run(q2)


def close_alerts(spark: SparkSession, history_path: str, alerts_path: str, threshold: int = 5,
                 size: str = "1 hour") -> None:
    """Alerts of the windows still open at the end of a finite input, counted from the stored
    failures. Call it once no more lines will come: an open window can't close by itself
    then, and stamps without a year leave no later time that could close it."""
    counts = (spark.read.parquet(history_path).groupBy(F.window("event_time", size), "ip")
              .agg(F.count(F.lit(1)).alias("failures")).where(F.col("failures") >= threshold)
              .select(F.col("window.start").alias("window_start"), "ip", "failures"))
    target = f"{alerts_path}/batch=last"
    if storage.exists(spark, target):
        return
    staging = f"{alerts_path}/_tmp-last-{uuid.uuid4().hex[:8]}"
    counts.join(read_alerts(spark, alerts_path), ["window_start", "ip"], "left_anti").write.mode(
        "errorifexists").parquet(staging)
    if not storage.rename(spark, staging, target):
        raise RuntimeError(f"could not publish {target}")


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts written so far (an empty frame before the first)."""
    if not storage.exists(spark, alerts_path):
        return spark.createDataFrame([], "window_start timestamp, ip string, failures bigint")
    return spark.read.parquet(alerts_path).select("window_start", "ip", "failures")
