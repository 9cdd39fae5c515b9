"""Table-management and format jobs over a data folder.

Jobs that store tables write below a fresh folder of the session's shared checkpoint
folder (or ``out_dir`` when given) and register catalog tables under run-unique names,
so repeated runs never collide or overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import changes, formats, tables, weblogs
from quarry.operators.relational import multiset_difference_counts
from quarry.session import new_work_dir
from quarry.sources import storage
from quarry.sources.catalog import MARKETPLACE_TABLES, Tables, load_table, table_path

ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                 "order_approved_at", "order_delivered_carrier_date",
                 "order_delivered_customer_date", "order_estimated_delivery_date"]


def _suffix() -> str:
    return uuid.uuid4().hex[:10]


ORDER_KEYED = {"mkt_orders": "order_id", "mkt_order_items": "order_id", "mkt_payments": "order_id",
               "mkt_reviews": "order_id"}


def marketplace_load(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     table_prefix: str | None = None) -> DataFrame:
    """Load the eight marketplace tables into curated ``cur_<name>`` tables below ``out_dir``
    (blank strings as null, placeholder category rows added), registered in the catalog as
    ``<table_prefix><name>``; safe to rerun after a stop. Reports rows read and written."""
    out_dir = out_dir or new_work_dir(spark, "curated")
    t = Tables(spark, data_dir)
    # Orders and their children are bucketed on order_id, so reports joining them from
    # the curated tables reuse that partitioning instead of shuffling.
    return tables.load_curated(spark, {name: getattr(t, name) for name in MARKETPLACE_TABLES}, out_dir,
                               bucket_keys=ORDER_KEYED, table_prefix=table_prefix or f"cur_{_suffix()}_")


def _seller_revenue_of(items: DataFrame) -> DataFrame:
    return items.groupBy("seller_id").agg(F.sum("price").alias("seller_revenue"))


def result_table_compare(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seller revenue from the source items against the same report from the curated copy."""
    out_dir = out_dir or new_work_dir(spark, "curated")
    prefix = f"compared_{_suffix()}_"
    marketplace_load(spark, data_dir, out_dir, prefix)
    a = _seller_revenue_of(load_table(spark, data_dir, "mkt_order_items"))
    b = _seller_revenue_of(tables.CuratedTables(spark, prefix).mkt_order_items)
    return multiset_difference_counts(a, b).withColumn(
        "identical", (F.col("only_in_a") == 0) & (F.col("only_in_b") == 0))


def canceled_orders_purge(spark: SparkSession, data_dir: str, status: str = "canceled",
                          out_dir: str | None = None) -> DataFrame:
    """Orders with ``status`` removed, and every child row that belongs to one of them. Children
    whose order is unknown are kept (an anti join against the removed ids)."""
    out_dir = out_dir or new_work_dir(spark, "purge")
    t = Tables(spark, data_dir)
    before = {"mkt_orders": t.mkt_orders, "mkt_order_items": t.mkt_order_items,
              "mkt_payments": t.mkt_payments, "mkt_reviews": t.mkt_reviews}
    after = tables.purge_orders(before["mkt_orders"], {k: v for k, v in before.items() if k != "mkt_orders"},
                                status)
    return tables.publish_purge(spark, before, after, out_dir)


def product_surrogate_keys(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Consecutive keys in product-id order plus defaults for missing attributes."""
    return tables.assign_surrogate_keys(load_table(spark, data_dir, "mkt_products"), start)


def daily_sales_summary_table(spark: SparkSession, data_dir: str, name: str = "daily_sales_summary",
                              out_dir: str | None = None) -> DataFrame:
    """Replace stored table ``name`` as a whole: write a new version, then swap the catalog entry
    to it. Until the next rebuild the table may be stale."""
    out_dir = out_dir or new_work_dir(spark, "daily-summary")
    t = Tables(spark, data_dir)
    return tables.rebuild_table(spark, tables.daily_sales_summary(t.mkt_orders, t.mkt_order_items),
                                name, out_dir)


def orders_database_export(spark: SparkSession, data_dir: str, url: str | None = None,
                           table: str = "ORDERS_EXPORT", partitions: int = 4) -> DataFrame:
    """Copy orders into a relational database in batches and read them back in parallel
    purchase-time ranges. Without ``url`` an in-memory embedded database inside this
    process is used, which suits a single-machine session only."""
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("pass the JDBC url of a database reachable from all executors")
        url = f"jdbc:derby:memory:quarry_{_suffix()};create=true"
    orders = load_table(spark, data_dir, "mkt_orders")
    formats.export_jdbc(orders, url, table)
    bounds = orders.agg(F.min("order_purchase_timestamp").alias("lo"),
                        F.max("order_purchase_timestamp").alias("hi")).first()
    back = formats.read_jdbc_by_range(spark, url, table, "order_purchase_timestamp",
                                      bounds["lo"], bounds["hi"], partitions)
    # Databases may return upper-case names and zoned timestamps: restore the schema.
    by_name = {c.lower(): c for c in back.columns}
    return back.select(*[F.col(by_name[f.name.lower()]).cast(f.dataType).alias(f.name)
                         for f in orders.schema.fields])


def nested_orders_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store orders with their items as nested JSON Lines, read them back and total each order."""
    out_dir = out_dir or new_work_dir(spark, "nested-orders")
    t = Tables(spark, data_dir)
    formats.write_jsonl(formats.nested_orders(t.mkt_orders, t.mkt_customers, t.mkt_order_items),
                        f"{out_dir}/orders_jsonl")
    docs = formats.read_jsonl(spark, f"{out_dir}/orders_jsonl", formats.NESTED_ORDER_SCHEMA)
    formats.order_item_rows(docs).write.mode("errorifexists").parquet(f"{out_dir}/order_items")
    return formats.order_item_totals(spark.read.parquet(f"{out_dir}/order_items"))


def review_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write as quoted CSV, read back and report the round trip and messages holding line breaks."""
    out_dir = out_dir or new_work_dir(spark, "reviews-csv")
    return formats.csv_round_trip(spark, load_table(spark, data_dir, "mkt_reviews"), f"{out_dir}/reviews",
                                  "review_comment_message")


def ratings_columnar_conversion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as CSV and as Parquet, read both back with its schema and report the round trip
    and bytes of each format."""
    out_dir = out_dir or new_work_dir(spark, "ratings-formats")
    return formats.columnar_conversion(spark, load_table(spark, data_dir, "movie_ratings"), out_dir)


def orders_partitioned_write(spark: SparkSession, data_dir: str, keep_from: str = "2022-01",
                             out_dir: str | None = None) -> DataFrame:
    """Write orders partitioned by purchase month, register the table, drop partitions before
    ``keep_from`` and report rows written and kept per month."""
    out_dir = out_dir or new_work_dir(spark, "orders-by-month")
    return tables.write_month_partitions(spark, load_table(spark, data_dir, "mkt_orders"),
                                         f"{out_dir}/orders", f"orders_by_month_{_suffix()}", keep_from)


def orders_incremental_extract(spark: SparkSession, data_dir: str,
                               cutoffs=("2022-01-01 00:00:00", "2023-01-01 00:00:00", None),
                               out_dir: str | None = None) -> DataFrame:
    """Runs the incremental copy once per cut-off (None = the latest timestamp), then
    once more at the last cut-off as a restart would, and returns the target table."""
    out_dir = out_dir or new_work_dir(spark, "orders-incremental")
    source = load_table(spark, data_dir, "mkt_orders")
    target, state = f"{out_dir}/target", f"{out_dir}/state"
    for cutoff in (*cutoffs, cutoffs[-1]):
        tables.incremental_copy(spark, source, "order_purchase_timestamp", target, state, cutoff)
    return tables.read_incremental_target(spark, target, ORDER_COLUMNS)


def table_statistics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the order items as a table, collect its statistics for the optimizer and report
    how unevenly its rows fall on purchase months."""
    out_dir = out_dir or new_work_dir(spark, "statistics")
    name = f"order_items_{_suffix()}"
    items = load_table(spark, data_dir, "mkt_order_items")
    storage.publish_table(spark, name, storage.write_version(items, out_dir))
    tables.analyze_table(spark, name, ["order_id", "seller_id", "price"])
    return tables.month_skew(load_table(spark, data_dir, "mkt_orders"), spark.table(name))


def log_compaction(spark: SparkSession, data_dir: str, target_bytes: int = 128 * 1024 * 1024,
                   out_dir: str | None = None) -> DataFrame:
    """Rewrite the raw log lines as files of about ``target_bytes``, each with a sorted range
    of log files and line numbers, and return them as a table."""
    out_dir = out_dir or new_work_dir(spark, "log-compaction")
    source = table_path(data_dir, "log_lines")
    path = tables.compact(spark, load_table(spark, data_dir, "log_lines"),
                          storage.content_bytes(spark, source), out_dir, ["log_file", "line_no"],
                          target_bytes)
    name = f"log_lines_{_suffix()}"
    storage.publish_table(spark, name, path)
    return spark.table(name)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each order's status, built per order from its timestamps."""
    return changes.status_history(load_table(spark, data_dir, "mkt_orders"))


def review_as_of_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review with the order status valid at its creation time (an as-of join: key equality
    plus valid_from <= t < valid_to)."""
    return changes.status_as_of(load_table(spark, data_dir, "mkt_reviews"),
                                changes.status_history(load_table(spark, data_dir, "mkt_orders")))


def marketplace_star_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """An item-grain sales fact with date, customer, product and seller dimensions."""
    out_dir = out_dir or new_work_dir(spark, "star")
    for name, df in formats.star_schema(Tables(spark, data_dir)).items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/fact_sales")


def weblog_parquet_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store requests by UTC day, check them against the parsed lines and report rows per day."""
    out_dir = out_dir or new_work_dir(spark, "weblog-store")
    lines = load_table(spark, data_dir, "log_lines")
    requests = weblogs.access_requests(lines)
    per_day, report = formats.store_requests_by_day(spark, requests, f"{out_dir}/requests")
    checked = report.first()
    if checked["missing_rows"] or checked["extra_rows"]:
        raise RuntimeError(f"stored requests differ from the parsed input: {checked.asDict()}")
    # Bytes stored against the raw access text, kept beside the table for inspection.
    formats.stored_size_report(spark, f"{out_dir}/requests", weblogs.access_lines(lines)).write.mode(
        "errorifexists").json(f"{out_dir}/size_report")
    return per_day


def event_props_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accept ``props`` when it is a JSON object; k as a long when it is a JSON integer, and the
    object's top-level keys sorted. Rejected rows keep their raw text."""
    out_dir = out_dir or new_work_dir(spark, "event-props")
    parsed = formats.parse_properties(load_table(spark, data_dir, "events"))
    parsed.where(~F.col("valid")).select("event_id", "ts", "props").write.mode(
        "errorifexists").parquet(f"{out_dir}/quarantine")
    return parsed.select("event_id", "ts", "valid", "k", "keys")


def orders_partition_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep orders in date ranges and split the catch-all once its first year is over; reports
    the stored rows of every partition before and after."""
    out_dir = out_dir or new_work_dir(spark, "order-ranges")
    orders = load_table(spark, data_dir, "mkt_orders")
    tables.create_ranges(spark, orders, out_dir)
    created = tables.range_counts(spark, orders.schema, out_dir, "created")
    tables.split_future(spark, orders.schema, out_dir)
    return created.unionByName(tables.range_counts(spark, orders.schema, out_dir, "split"))
