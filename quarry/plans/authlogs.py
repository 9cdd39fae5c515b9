"""SSH daemon log reports: parsing, failed and accepted logins, suspicious sources and a
one-row security summary.

``lines`` is the raw line table; auth files are those whose path starts with ``auth/``.
A 'message repeated N times: [ ... ]' wrapper counts as one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.logformat import (ACCEPTED, AUTH_FAILURE_TEXT, BREAK_IN, BREAK_IN_TEXT,
                                        FAILED_PASSWORD, INVALID_USER, parse_auth_lines,
                                        unwrap_repeated)
from quarry.operators.quality import union_all
from quarry.operators.ordering import materialize
from quarry.operators.relational import top_rows

IPV4_ANYWHERE = r"\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b"


def auth_lines(lines: DataFrame) -> DataFrame:
    """Lines of SSH auth files."""
    return lines.where(F.col("log_file").startswith("auth/"))


def parse_auth_log(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Matching auth lines split into stamp, host, process id and message.

    With ``strict`` the job fails on the first line that does not fit the format."""
    parsed = parse_auth_lines(auth_lines(lines))
    if strict:
        parsed = parsed.where(F.coalesce(F.when(~F.col("matched"), F.raise_error(
            F.concat(F.lit("malformed auth line: "), F.col("log_file"), F.lit(":"),
                     F.col("line_no").cast("string")))).cast("boolean"), F.lit(True)))
    return parsed.where("matched").select("log_file", "line_no", "stamp", "host", "process_id", "message")


def malformed_auth_lines(lines: DataFrame) -> DataFrame:
    """Auth lines that do not fit the syslog format, kept apart for inspection."""
    return parse_auth_lines(auth_lines(lines)).where(~F.col("matched")).select("log_file", "line_no", "line")


def store_malformed_auth_lines(lines: DataFrame, base_dir: str) -> None:
    """Write the auth lines that do not fit the format to ``base_dir``/malformed and their
    number per log file to ``base_dir``/malformed_counts."""
    malformed_auth_lines(lines).write.mode("errorifexists").parquet(f"{base_dir}/malformed")
    (lines.sparkSession.read.parquet(f"{base_dir}/malformed").groupBy("log_file")
     .agg(F.count(F.lit(1)).alias("malformed_lines"))
     .write.mode("errorifexists").parquet(f"{base_dir}/malformed_counts"))


def failed_logins(lines: DataFrame) -> DataFrame:
    """Failed-password events: user, source address, port and whether the user was invalid."""
    parsed = parse_auth_log(lines)
    inner = unwrap_repeated(F.col("message"))
    events = parsed.select("log_file", "line_no", "host", "stamp", inner.alias("m")).where(
        F.col("m").rlike(FAILED_PASSWORD))
    return events.select(
        "log_file", "line_no",
        F.regexp_extract("m", FAILED_PASSWORD, 2).alias("username"),
        F.regexp_extract("m", FAILED_PASSWORD, 3).alias("ip"),
        F.regexp_extract("m", FAILED_PASSWORD, 4).try_cast("int").alias("port"),
        (F.regexp_extract("m", FAILED_PASSWORD, 1) != "").alias("is_invalid_user"))


def failed_logins_with_stamp(lines: DataFrame) -> DataFrame:
    """Failed-password events with the line's stamp (for time-based alerting)."""
    stamps = parse_auth_log(lines).select("log_file", "line_no", "stamp")
    return failed_logins(lines).join(stamps, ["log_file", "line_no"])


def failed_login_summary(lines: DataFrame, k: int = 5) -> DataFrame:
    """Failures per user name and per source address, with the top five of each ranked.

    One aggregation over (kind, value) pairs, written once; the top k per kind come from
    that small table and are joined back, so every value keeps its count."""
    events = failed_logins(lines)
    pairs = F.array(F.struct(F.lit("user").alias("kind"), F.col("username").alias("value")),
                    F.struct(F.lit("ip").alias("kind"), F.col("ip").alias("value")))
    counts = materialize(events.select(F.explode(pairs).alias("p")).groupBy("p.kind", "p.value")
                         .agg(F.count(F.lit(1)).alias("failures")))
    frames = []
    for kind in ("user", "ip"):
        of_kind = counts.where(F.col("kind") == kind)
        top = top_rows(of_kind, [F.col("failures").desc(), F.col("value").asc()], k, "top_rank").select(
            "value", "top_rank")
        frames.append(of_kind.join(top, "value", "left").select(
            "kind", "value", "failures", F.col("top_rank").cast("int")))
    return union_all(frames)


def suspicious_sources(lines: DataFrame) -> DataFrame:
    """Addresses seen both in invalid-user events and in break-in warnings.

    Each message is classified once; one aggregation per address counts both kinds."""
    messages = parse_auth_log(lines).select("message")
    invalid = F.col("message").rlike(INVALID_USER)
    breakin = F.col("message").rlike(BREAK_IN)
    events = messages.where(invalid | breakin).select(
        F.when(invalid, F.lit("invalid")).otherwise(F.lit("breakin")).alias("kind"),
        F.when(invalid, F.regexp_extract("message", INVALID_USER, 2))
        .otherwise(F.regexp_extract("message", BREAK_IN, 2)).alias("ip"),
        F.when(invalid, F.regexp_extract("message", INVALID_USER, 1))
        .otherwise(F.regexp_extract("message", BREAK_IN, 1)).alias("name"))
    is_invalid, is_breakin = F.col("kind") == "invalid", F.col("kind") == "breakin"
    per_ip = events.groupBy("ip").agg(
        F.count_if(is_invalid).alias("invalid_user_events"),
        F.count_distinct(F.when(is_invalid, F.col("name"))).alias("distinct_invalid_users"),
        F.count_if(is_breakin).alias("breakin_events"),
        F.count_distinct(F.when(is_breakin, F.col("name"))).alias("distinct_breakin_names"))
    return per_ip.where((F.col("invalid_user_events") > 0) & (F.col("breakin_events") > 0))


def accepted_logins(lines: DataFrame) -> DataFrame:
    """Successful logins with method, user, source address and port."""
    parsed = parse_auth_log(lines).where(F.col("message").rlike(ACCEPTED))
    return parsed.select(
        "log_file", "line_no", "host",
        F.regexp_extract("message", ACCEPTED, 1).alias("method"),
        F.regexp_extract("message", ACCEPTED, 2).alias("username"),
        F.regexp_extract("message", ACCEPTED, 3).alias("ip"),
        F.regexp_extract("message", ACCEPTED, 4).try_cast("int").alias("port"))


def security_report(lines: DataFrame, min_failures: int = 10) -> DataFrame:
    """One-row security summary: event totals, accepted logins, distinct IPv4 addresses,
    suspicious addresses and the top attacker.

    Every auth line is parsed once and gives a row for each thing it reports: what kind of
    event, and which address. These are counted together and stored; the report then only
    reads the counts, one row per kind and address."""
    parsed = parse_auth_lines(auth_lines(lines))
    message = F.when(F.col("matched"), F.col("message"))
    inner = unwrap_repeated(message)
    reports = {"invalid_user_events": message.rlike(INVALID_USER), "accepted_logins": message.rlike(ACCEPTED),
               "authentication_failures": F.col("line").contains(AUTH_FAILURE_TEXT), "breakin_warnings": F.col("line").contains(BREAK_IN_TEXT)}
    fact = lambda kind, address=F.lit(None): F.struct(F.lit(kind).alias("kind"), address.cast("string").alias("address"))
    facts = F.array(fact("total_lines"), F.when(inner.rlike(FAILED_PASSWORD), fact("failure", F.regexp_extract(inner, FAILED_PASSWORD, 3))),
                    *[F.when(found, fact(kind)) for kind, found in reports.items()])
    addresses = F.transform(F.array_distinct(F.regexp_extract_all("line", F.lit(IPV4_ANYWHERE), 0)), lambda x: fact("address", x))
    counts = materialize(parsed.select(F.explode(F.concat(facts, F.coalesce(addresses, F.array().cast("array<struct<kind: string, address: string>>")))).alias("f"))
                         .where("f IS NOT NULL").groupBy("f.kind", "f.address").agg(F.count(F.lit(1)).alias("n")))
    failures = counts.where("kind = 'failure'")
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("long")
    top = top_rows(failures, [F.col("n").desc(), F.col("address").asc()], 1)
    is_ipv4 = F.forall(F.split("address", r"\."), lambda part: part.cast("int") <= 255)
    return counts.agg(
        total("total_lines").alias("total_lines"), total("failure").alias("failed_passwords"),
        *[total(kind).alias(kind) for kind in ("authentication_failures", "invalid_user_events", "breakin_warnings", "accepted_logins")],
        F.count_if((F.col("kind") == "address") & is_ipv4).alias("distinct_ipv4"),
        F.count_if((F.col("kind") == "failure") & (F.col("n") >= min_failures)).alias("suspicious_ips")).select(
        "*", top.select("address").scalar().alias("top_attacker_ip"), top.select("n").scalar().alias("top_attacker_failures"))
