"""Streaming jobs over a data folder: the tables' Parquet files are read as a stream.

Each job runs its query to completion of the available input, then returns the sink
table as a batch DataFrame. Rerunning with the same ``out_dir`` resumes from the
checkpoint and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_work_dir
from quarry.sources.catalog import table_path
from quarry.streaming import jobs as streaming


def _glob(data_dir: str, name: str) -> str:
    # A file-stream source needs a folder or a glob; the glob also picks up new files.
    return table_path(data_dir, name) + "*"


def stream_access_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse log lines as they arrive; returns the stored requests. Rejected lines are stored
    apart."""
    out_dir = out_dir or new_work_dir(spark, "stream-access")
    lines = streaming.read_stream(spark, _glob(data_dir, "log_lines"), streaming.LINES_SCHEMA)
    streaming.run_access_log_ingest(lines, f"{out_dir}/requests", f"{out_dir}/quarantine",
                                    f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/requests")


def stream_event_dedup(spark: SparkSession, data_dir: str, delay: str = "1 day",
                       out_dir: str | None = None, max_files: int = 64) -> DataFrame:
    """Events without those delivered again within ``delay``, as stored. A backlog is read in
    batches of ``max_files`` files; after each, ids older than ``delay`` leave the state. Events
    may come in any order as long as none is later than ``delay``."""
    out_dir = out_dir or new_work_dir(spark, "stream-dedup")
    events = streaming.read_stream(spark, _glob(data_dir, "events"), streaming.EVENTS_SCHEMA, max_files)
    streaming.run_to_files(streaming.dedup_stream(events, delay), f"{out_dir}/events",
                           f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/events")
