"""Web access-log jobs: parse, quarantine, validate addresses, geolocate and report.

``lines`` is the raw line table (log_file, line_no, line); access files are those whose
path starts with ``access/``. Parsing is pure JVM expressions (see
:mod:`quarry.functions.logformat`); the geolocation is a sorted range lookup, not a
nested-loop join. One crawler address makes about a tenth of all requests, so every
per-address measure aggregates with map-side partial results before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import percent, utc_date, utc_hour
from quarry.functions.logformat import is_blank, parse_access_lines
from quarry.functions.network import with_ip_key
from quarry.operators.quality import union_all
from quarry.operators.ranges import range_lookup
from quarry.operators.ordering import materialize, with_position

REQUEST_FIELDS = ["ip", "ts", "method", "url", "http_version", "status_code", "content_length",
                  "referrer", "user_agent"]
ACCESS_COLUMNS = ["log_file", "line_no", *REQUEST_FIELDS]


def access_lines(lines: DataFrame) -> DataFrame:
    """Lines of web access files."""
    return lines.where(F.col("log_file").startswith("access/"))


def classified_access_lines(lines: DataFrame) -> DataFrame:
    """Access lines with blank and accepted flags and their parsed request fields."""
    return parse_access_lines(access_lines(lines))


def access_requests(lines: DataFrame) -> DataFrame:
    """Accepted access lines as typed requests (repeats kept)."""
    return classified_access_lines(lines).where("accepted").select(*ACCESS_COLUMNS)


def access_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank access lines that fail the combined format, with their position."""
    return (classified_access_lines(lines).where(~F.col("blank") & ~F.col("accepted"))
            .select("log_file", "line_no", "line"))


def store_access_log(lines: DataFrame, accepted_path: str, rejected_path: str) -> dict:
    """Write accepted requests sorted by time and the quarantined lines; return counts
    that reconcile: accepted + rejected + blank = access input lines.

    Every line is parsed once; sorting, which reads its input twice, starts from the stored
    fields. The raw text is kept of rejected lines only."""
    kept_text = F.when(~F.col("accepted"), F.col("line")).alias("line")
    classified = materialize(classified_access_lines(lines).select(*ACCESS_COLUMNS, "accepted", "blank", kept_text))
    accepted = classified.where("accepted").select(*ACCESS_COLUMNS)
    accepted.orderBy(F.col("ts").asc_nulls_first(), "log_file", "line_no").write.mode(
        "errorifexists").parquet(accepted_path)
    classified.where(~F.col("blank") & ~F.col("accepted")).select(
        "log_file", "line_no", "line").write.mode("errorifexists").parquet(rejected_path)
    counts = classified.agg(F.count(F.lit(1)).alias("input"),
                            F.count_if("accepted").alias("accepted"),
                            F.count_if(~F.col("blank") & ~F.col("accepted")).alias("rejected"),
                            F.count_if("blank").alias("blank")).first().asDict()
    if counts["accepted"] + counts["rejected"] + counts["blank"] != counts["input"]:
        raise RuntimeError(f"access lines do not reconcile: {counts}")
    return counts


def client_addresses(lines: DataFrame) -> DataFrame:
    """Distinct trimmed client addresses of accepted requests, validated, with hex keys."""
    ips = access_requests(lines).select(F.trim("ip").alias("ip")).distinct()
    keyed = with_ip_key(ips, "ip", "ip_hex", "family")
    return keyed.select("ip", F.col("ip_hex").isNotNull().alias("is_valid"), "family", "ip_hex")


def geolocate_ips(addresses: DataFrame, networks: DataFrame) -> DataFrame:
    """Valid addresses with country, state and city from a network table holding
    non-overlapping ranges ``start_hex``..``end_hex`` (32-digit hex keys)."""
    # The validity filter comes after the lookup: placed before it, the optimizer would
    # push it below the address de-duplication and compute keys for every request row.
    keyed = addresses.select("ip", "family", "ip_hex")
    located = range_lookup(keyed, "ip_hex", networks, "start_hex", "end_hex",
                           ["country", "state", "city"])
    return located.where(F.col("ip_hex").isNotNull()).select("ip", "family", "country", "state", "city")


def enrich_requests(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Accepted requests with the place of their trimmed address (many-to-one, left).

    Fails when the mapping holds an address twice, since that would add rows.
    """
    repeated = (mapping.groupBy("ip").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                .select(F.count(F.lit(1))).scalar())
    places = mapping.select(F.col("ip").alias("__ip"), "country", "state", "city")
    requests = access_requests(lines).withColumn("__ip", F.trim("ip"))
    guard = F.when(repeated > 0, F.raise_error(F.lit("address mapping holds an address twice")))
    return (requests.join(places, "__ip", "left")
            .where(F.coalesce(guard.cast("boolean"), F.lit(True)))
            .select("log_file", "line_no", "ip", "ts", "status_code", "country", "state", "city"))


def unlocated_percent(enriched: DataFrame) -> DataFrame:
    """Requests and the percent of them without a country."""
    return enriched.agg(F.count(F.lit(1)).alias("requests"),
                        percent(F.count_if(F.col("country").isNull()), F.count(F.lit(1)))
                        .alias("unlocated_percent"))


def store_enriched_requests(lines: DataFrame, mapping: DataFrame, base_dir: str) -> DataFrame:
    """Write the requests with their places to ``base_dir``/requests and the percent without
    a country to ``base_dir``/unlocated; returns the stored requests."""
    enrich_requests(lines, mapping).write.mode("errorifexists").parquet(f"{base_dir}/requests")
    stored = lines.sparkSession.read.parquet(f"{base_dir}/requests")
    unlocated_percent(stored).write.mode("errorifexists").parquet(f"{base_dir}/unlocated")
    return stored


def traffic_overview(lines: DataFrame) -> DataFrame:
    """One pass over the parsed requests: rows are first counted per distinct request
    (the nine fields), which gives the repeats, and the one-row summary is aggregated
    from those counts."""
    per_request = access_requests(lines).groupBy(*REQUEST_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    return per_request.agg(
        F.sum("n").alias("requests"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("ip").alias("distinct_ips"), F.count_distinct("url").alias("distinct_urls"),
        F.coalesce(F.sum(F.col("content_length") * F.col("n")), F.lit(0)).cast("long").alias("total_bytes"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")).select(
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"), "distinct_ips", "distinct_urls",
        (F.coalesce("requests", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
        "total_bytes", (F.col("total_bytes") / F.lit(1048576.0)).alias("total_mib"), "first_ts", "last_ts",
        (F.unix_seconds("last_ts") - F.unix_seconds("first_ts")).alias("span_seconds"))


def status_class(status: str = "status_code"):
    """Status class name of an HTTP status code column."""
    s = F.col(status)
    return (F.when(s.between(100, 199), "informational").when(s.between(200, 299), "successful")
            .when(s.between(300, 399), "redirection").when(s.between(400, 499), "client_error")
            .when(s.between(500, 599), "server_error").otherwise("invalid"))


BOUNDED_DIMENSIONS = ("status_code", "status_class")
TOP_DIMENSIONS = {"url": 20, "ip": 20, "user_agent": 10}


def traffic_breakdown(lines: DataFrame) -> DataFrame:
    """Request counts per (dimension, value) from one parse and one aggregation.

    Status codes and classes have few values and are ranked in one window. Methods are
    whatever the log says, so their ranks come from a global order. Of URLs, addresses and
    agents only the leading ones are ranked, by a row-number limit that Spark evaluates as a
    top-k inside each partition before the shuffle. No task ever holds all values of a
    dimension."""
    req = access_requests(lines)
    pairs = F.array(
        F.struct(F.lit("method").alias("d"), F.col("method").alias("v")),
        F.struct(F.lit("status_code").alias("d"), F.col("status_code").cast("string").alias("v")),
        F.struct(F.lit("status_class").alias("d"), status_class().alias("v")),
        *[F.struct(F.lit(d).alias("d"), F.col(d).alias("v")) for d in TOP_DIMENSIONS])
    # The counts (one row per distinct value) are written once, so the two ranking
    # branches below do not each parse the log lines again.
    counts = materialize(req.select(F.explode(pairs).alias("p"))
                         .groupBy(F.col("p.d").alias("dimension"), F.col("p.v").alias("value"))
                         .agg(F.count(F.lit(1)).alias("requests")))
    order = Window.partitionBy("dimension").orderBy(F.col("requests").desc(), F.col("value").asc())
    bounded = (counts.where(F.col("dimension").isin(*BOUNDED_DIMENSIONS))
               .withColumn("rank", F.row_number().over(order)))
    widest = max(TOP_DIMENSIONS.values())
    top = (counts.where(F.col("dimension").isin(*TOP_DIMENSIONS))
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= widest))
    limits = F.create_map(*[x for d, k in TOP_DIMENSIONS.items() for x in (F.lit(d), F.lit(k))])
    top = top.where(F.col("rank") <= F.element_at(limits, F.col("dimension")))
    methods = with_position(counts.where("dimension = 'method'"), [F.col("requests").desc(), F.col("value").asc()], "rank")
    return union_all([part.select("dimension", "value", "requests", F.col("rank").cast("int").alias("rank"))
                      for part in (bounded, methods, top)])


def error_report(lines: DataFrame) -> DataFrame:
    """Client and server error counts with their share of all requests, per class and per status
    code. The requests are counted per status once; all else follows from these few rows."""
    req = materialize(access_requests(lines).groupBy("status_code").agg(F.count(F.lit(1)).alias("requests")))
    total = req.select(F.sum("requests")).scalar()
    share = F.coalesce(percent(F.col("requests"), total), F.lit(0.0))
    cls = F.when(F.col("status_code").between(400, 499), "4xx").when(
        F.col("status_code").between(500, 599), "5xx")
    per_code = req.select(cls.alias("error_class"), "status_code", "requests").where(F.col("error_class").isNotNull())
    classes = req.sparkSession.createDataFrame([("4xx",), ("5xx",)], "error_class string")
    per_class = (classes.join(per_code.groupBy("error_class").agg(F.sum("requests").alias("requests")),
                              "error_class", "left")
                 .select("error_class", F.lit(None).cast("int").alias("status_code"),
                         F.coalesce("requests", F.lit(0)).cast("long").alias("requests")))
    return per_class.unionByName(per_code).select("error_class", "status_code", "requests",
                                                  share.alias("percent_of_all"))


def error_top_urls(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k URLs with the most client errors and the k with the most server errors.

    One aggregation over (class, URL); the literal rank limit lets Spark keep only the
    top k per class inside each partition before the shuffle."""
    cls = (F.when(F.col("status_code").between(400, 499), "4xx")
           .when(F.col("status_code").between(500, 599), "5xx"))
    counts = (access_requests(lines).select(cls.alias("error_class"), "url").where(F.col("error_class").isNotNull())
              .groupBy("error_class", "url").agg(F.count(F.lit(1)).alias("requests")))
    order = Window.partitionBy("error_class").orderBy(F.col("requests").desc(), F.col("url").asc())
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("error_class", "url", "requests", "rank"))


def geo_traffic(enriched: DataFrame) -> DataFrame:
    """Requests, distinct addresses and errors per country, state and city; unlocated traffic is
    its own group."""
    frames = []
    for level in ("country", "state", "city"):
        frames.append(enriched.groupBy(F.col(level).alias("place")).agg(
            F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("distinct_ips"),
            F.count_if(F.col("status_code").between(400, 499)).alias("client_errors"),
            F.count_if(F.col("status_code").between(500, 599)).alias("server_errors"))
            .select(F.lit(level).alias("level"), "place", "requests", "distinct_ips",
                    "client_errors", "server_errors"))
    return union_all(frames)


def traffic_by_time(lines: DataFrame) -> DataFrame:
    """Requests per UTC day and hour of day, the busiest of each, and unparsed timestamps.

    One parse and one aggregation over weighted (grain, bucket) pairs, plus one literal
    zero row so the unparsed count is present even when it is 0; the busiest flag then
    compares at most 24 hours and one row per day."""
    req = access_requests(lines).select("ts")

    def pair(grain: str, bucket, weight) -> F.Column:
        return F.struct(F.lit(grain).alias("grain"), bucket.cast("string").alias("bucket"),
                        F.lit(weight).cast("long").alias("w"))

    pairs = F.when(F.col("ts").isNull(), F.array(pair("unparsed", F.lit(None), 1))).otherwise(F.array(
        pair("day", F.date_format(utc_date("ts"), "yyyy-MM-dd"), 1),
        pair("hour", F.lpad(utc_hour("ts").cast("string"), 2, "0"), 1)))
    exploded = req.select(F.explode(pairs).alias("p")).select("p.*")
    zero = req.sparkSession.createDataFrame([("unparsed", None, 0)], "grain string, bucket string, w bigint")
    counts = exploded.unionByName(zero).groupBy("grain", "bucket").agg(F.sum("w").alias("requests"))
    busy = Window.partitionBy("grain")
    return counts.select("grain", "bucket", F.col("requests").cast("long").alias("requests"),
                         ((F.col("grain") != "unparsed")
                          & (F.col("requests") == F.max("requests").over(busy))).alias("busiest"))


def daily_uniques(lines: DataFrame) -> DataFrame:
    """Per UTC day of accepted requests: requests and distinct client addresses (trimmed),
    to follow traffic growth; requests without a valid time are left out."""
    req = access_requests(lines).where(F.col("ts").isNotNull())
    return req.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct(F.trim("ip")).alias("distinct_ips"))


def search_logs(lines: DataFrame, pattern: str = "Failed password", file_prefix: str = "") -> DataFrame:
    """Lines matching a regular expression, optionally within files with a given prefix."""
    selected = lines.where(F.col("log_file").startswith(file_prefix)) if file_prefix else lines
    return selected.where(F.coalesce(F.col("line").rlike(pattern), F.lit(False))).select(
        "log_file", "line_no", "line")


def search_log_files(spark, path_glob: str, pattern: str) -> DataFrame:
    """Lines matching ``pattern`` across raw log files (plain or gzip-compressed, which
    Spark's text reader decompresses), with the file they came from. Line positions are
    not known for raw files; use the line table for positions."""
    text = spark.read.text(path_glob).select(F.col("value").alias("line"),
                                             F.col("_metadata.file_path").alias("log_file"))
    return text.where(F.coalesce(F.col("line").rlike(pattern), F.lit(False))).select("log_file", "line")


def log_file_inventory(lines: DataFrame) -> DataFrame:
    """Per log file: lines, blank lines, first and last position and whether positions are gap-free."""
    per_file = lines.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_blank(F.col("line"))).alias("blank_lines"),
        F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"),
        F.count_distinct("line_no").alias("distinct_positions"))
    complete = ((F.col("first_line_no") == 1) & (F.col("last_line_no") == F.col("lines"))
                & (F.col("distinct_positions") == F.col("lines")))
    return per_file.select("log_file", F.split("log_file", "/")[0].alias("kind"), "lines",
                           "blank_lines", "first_line_no", "last_line_no", complete.alias("complete"))
