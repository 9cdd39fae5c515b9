"""What visitors do on the site: their sessions, URL parameters and search terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import utc_date, utc_epoch_seconds
from quarry.operators.ordering import materialize
from quarry.operators.relational import join_null_safe
from quarry.plans.weblogs import access_requests
from quarry.sources.catalog import load_table

VISITOR = ["ip", "user_agent"]


def session_hits(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Requests with the ``session_start`` of their visit: a run of a visitor's requests without
    a pause of more than ``gap_minutes``. ``n`` counts equal requests of one moment.

    Requests are compared with the one before them inside a visitor's hour. What crosses the
    full hour comes from a table with one row per visitor and hour, so no task has to sort all
    requests of a crawler that never stops, nor those of its busiest day."""
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    hits = (requests.where(F.col("ts").isNotNull()).withColumn("hour", F.floor(utc_epoch_seconds("ts") / 3600))
            .groupBy(*VISITOR, "hour", "ts", "url").agg(F.count(F.lit(1)).alias("n")))
    in_hour = Window.partitionBy(*VISITOR, "hour").orderBy("ts")
    starts = hits.withColumn("before", F.lag("ts").over(in_hour)).withColumn(
        "start", F.when(F.col("ts") > F.col("before") + gap, F.col("ts")))
    marked = materialize(starts.withColumn("own_start", F.max("start").over(in_hour)).drop("before", "start"))

    over_hours = Window.partitionBy(*VISITOR).orderBy("hour")
    hours = marked.groupBy(*VISITOR, "hour").agg(F.min("ts").alias("first"), F.max("ts").alias("last"),
                                               F.max("own_start").alias("last_start"))
    opened = hours.withColumn("before", F.lag("last").over(over_hours)).withColumn(
        "opens", F.when(F.col("before").isNull() | (F.col("first") > F.col("before") + gap), F.col("first")))
    earlier = F.last(F.coalesce("last_start", "opens"), ignorenulls=True).over(
        over_hours.rowsBetween(Window.unboundedPreceding, -1))
    carried = opened.select(F.col("ip").alias("__ip"), F.col("user_agent").alias("__agent"), F.col("hour").alias("__hour"),
                            F.coalesce("opens", earlier).alias("carried"))
    same = (F.col("ip").eqNullSafe(F.col("__ip")) & F.col("user_agent").eqNullSafe(F.col("__agent"))
            & (F.col("hour") == F.col("__hour")))
    return marked.join(carried, same).select(*VISITOR, "ts", "url", "n", F.coalesce("own_start", "carried").alias("session_start"))


def sessions(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit with its span, requests and distinct URLs."""
    return (session_hits(requests, gap_minutes).groupBy(*VISITOR, "session_start")
            .agg(F.max("ts").alias("session_end"), F.sum("n").alias("requests"), F.count_distinct("url").alias("urls"))
            .select(*VISITOR, "session_start", "session_end", "requests", "urls"))


def weblog_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits to the site per address and browser."""
    return sessions(access_requests(load_table(spark, data_dir, "log_lines")), gap_minutes)


def conversion(hits: DataFrame) -> DataFrame:
    """Per UTC date on which visits start: how many see a product, then the cart, then the
    checkout, and the share that gets there.

    Each step is the first one not earlier than the step before. Only the few requests for a
    step are kept after counting the visits, and they are condensed step by step, so a visit
    of any length stays one row."""
    path = F.substring_index("url", "?", 1)
    step = F.when(path.startswith("/product/"), 1).when(path == "/cart", 2).when(path == "/checkout", 3)
    visit = [*VISITOR, "session_start"]
    moments = materialize(hits.groupBy(*visit, step.alias("step"), F.when(step.isNotNull(), F.col("ts")).alias("at")).agg(F.count(F.lit(1)).alias("n")))
    reached = moments.groupBy(*visit).agg(F.min(F.when(F.col("step") == 1, F.col("at"))).alias("reached"))
    found = reached.withColumn("steps", F.col("reached").isNotNull().cast("int"))
    for number in (2, 3):
        later = moments.where(F.col("step") == number).select(*visit, "at")
        met = join_null_safe(later, found.where(F.col("steps") == number - 1), visit).where("at >= reached").groupBy(*visit).agg(F.min("at").alias("next"))
        found = join_null_safe(found, met, visit, "left").select(
            *visit, F.coalesce("next", "reached").alias("reached"), (F.col("steps") + F.col("next").isNotNull().cast("int")).alias("steps"))
    names = ("product_visits", "cart_visits", "checkout_visits")
    counts = found.groupBy(utc_date("session_start").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("visits"), *[F.count_if(F.col("steps") >= i + 1).alias(name) for i, name in enumerate(names)])
    return counts.withColumn("conversion", F.col("checkout_visits") / F.col("visits"))


def visit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visits of each day get from a product to the cart and on to checkout."""
    return conversion(session_hits(access_requests(load_table(spark, data_dir, "log_lines"))))


def _decoded(text: Column) -> Column:
    # A broken escape leaves the text as it stands.
    return F.coalesce(F.try_url_decode(text), text)


def with_parameters(requests: DataFrame) -> DataFrame:
    """Requests whose URL has a '?', with its ``path`` and a map of its ``parameters``. Of a
    repeated name the last value counts."""
    found = requests.where(F.col("url").contains("?")).withColumn("__at", F.instr("url", "?"))
    parts = F.filter(F.split(F.expr("substring(url, __at + 1)"), "&"), lambda p: p != "")
    found = found.select("*", F.expr("left(url, __at - 1)").alias("path"), parts.alias("__parts"))
    found = found.withColumn("__names", F.transform("__parts", lambda p: _decoded(F.substring_index(p, "=", 1))))
    found = found.withColumn("__values", F.transform("__parts", lambda p: _decoded(
        F.when(p.contains("="), F.regexp_replace(p, "^[^=]*=", "")).otherwise(""))))
    pairs = F.arrays_zip("__names", "__values")
    kept = F.filter(pairs, lambda p, i: F.array_position(F.reverse("__names"), p["__names"]) == F.size("__names") - i)
    return found.withColumn("parameters", F.map_from_entries(kept)).drop("__at", "__parts", "__names", "__values")


def weblog_url_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path and query parameters of every request that has any."""
    return with_parameters(access_requests(load_table(spark, data_dir, "log_lines"))).select(
        "log_file", "line_no", "path", "parameters")


def site_search_terms(spark: SparkSession, data_dir: str, parameter: str = "q") -> DataFrame:
    """Search terms, whatever their case, with searches, searching addresses and first use."""
    requests = with_parameters(access_requests(load_table(spark, data_dir, "log_lines")))
    term = F.lower(F.regexp_replace(F.col("parameters")[parameter], r"(?U)^\s+|\s+$", ""))
    return requests.select(term.alias("term"), "ip", "ts").where(F.col("term") != "").groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("ip").alias("addresses"), F.min("ts").alias("first_seen"))
