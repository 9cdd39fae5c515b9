"""Log jobs over the raw line table of a data folder (access and SSH auth files).

See :mod:`quarry.plans.weblogs` and :mod:`quarry.plans.authlogs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import authlogs, weblogs
from quarry.session import new_work_dir
from quarry.sources.catalog import load_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "log_lines")


def access_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse and store accepted requests (sorted by time) and quarantined lines; returns
    the stored request table."""
    out_dir = out_dir or new_work_dir(spark, "access-log")
    weblogs.store_access_log(_lines(spark, data_dir), f"{out_dir}/requests", f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/requests")


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank access lines that fail the combined format, with their position."""
    return weblogs.access_rejects(_lines(spark, data_dir))


def distinct_client_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed client addresses of accepted requests, validated, with hex keys."""
    return weblogs.client_addresses(_lines(spark, data_dir))


def traffic_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass over the parsed requests: rows are first counted per distinct request (the nine
    fields), which gives the repeats, and the one-row summary is aggregated from those counts."""
    return weblogs.traffic_overview(_lines(spark, data_dir))


def traffic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request counts per (dimension, value) from one parse and one aggregation."""
    return weblogs.traffic_breakdown(_lines(spark, data_dir))


def error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client and server error counts with their share of all requests, per class and per status
    code."""
    return weblogs.error_report(_lines(spark, data_dir))


def error_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k URLs with the most client errors and the k with the most server errors."""
    return weblogs.error_top_urls(_lines(spark, data_dir))


def traffic_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC day and hour of day, the busiest of each, and unparsed timestamps."""
    return weblogs.traffic_by_time(_lines(spark, data_dir))


def search_logs(spark: SparkSession, data_dir: str, pattern: str = "Failed password",
                file_prefix: str = "") -> DataFrame:
    """Lines matching a regular expression, optionally within files with a given prefix."""
    return weblogs.search_logs(_lines(spark, data_dir), pattern, file_prefix)


def log_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines, blank lines, first and last position and whether positions are
    gap-free."""
    return weblogs.log_file_inventory(_lines(spark, data_dir))


def parse_auth_log(spark: SparkSession, data_dir: str, strict: bool = False,
                   out_dir: str | None = None) -> DataFrame:
    """Matching auth lines split into stamp, host, process id and message. Other lines are
    stored and counted apart; with ``strict`` they make the job fail."""
    lines = _lines(spark, data_dir)
    authlogs.store_malformed_auth_lines(lines, out_dir or new_work_dir(spark, "auth-log"))
    return authlogs.parse_auth_log(lines, strict)


def failed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed-password events: user, source address, port and whether the user was invalid."""
    return authlogs.failed_logins(_lines(spark, data_dir))


def failed_login_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per user name and per source address, with the top five of each ranked."""
    return authlogs.failed_login_summary(_lines(spark, data_dir))


def suspicious_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses seen both in invalid-user events and in break-in warnings."""
    return authlogs.suspicious_sources(_lines(spark, data_dir))


def security_report(spark: SparkSession, data_dir: str, min_failures: int = 10) -> DataFrame:
    """One-row security summary: event totals, accepted logins, distinct IPv4 addresses, suspicious
    and top attacker."""
    return authlogs.security_report(_lines(spark, data_dir), min_failures)


def accepted_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logins with method, user, source address and port."""
    return authlogs.accepted_logins(_lines(spark, data_dir))


def weblog_daily_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of accepted requests: requests and distinct client addresses."""
    return weblogs.daily_uniques(_lines(spark, data_dir))
