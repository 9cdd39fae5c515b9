"""Table management: curated loads, purges, keys, stored summaries, partitions,
incremental copies, staged merges, statistics and compaction.

Parquet tables cannot be updated in place, so every change is written as a new version
folder and then published (a catalog location swap or a folder rename), never by
rewriting files readers may be using. Jobs only ever add folders; they do not delete data.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import month_label, percent
from quarry.operators.ordering import with_position
from quarry.sources import storage

# ---------------------------------------------------------------- curated load


def blank_strings_to_null(df: DataFrame) -> DataFrame:
    """Empty string values become null; every other value is kept as it is."""
    return df.select(*[
        F.when(F.col(f"`{f.name}`") == "", F.lit(None).cast("string")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields])


def placeholder_categories(products: DataFrame, names: DataFrame) -> DataFrame:
    """One row (null English name) per product category missing from the name table."""
    used = products.where(F.col("product_category_name").isNotNull()).select("product_category_name").distinct()
    return used.join(names.select("product_category_name"), "product_category_name", "left_anti").select(
        "product_category_name", F.lit(None).cast("string").alias("product_category_name_english"))


def _row_count(spark: SparkSession, path: str, schema: T.StructType) -> int:
    # The declared schema also reads a folder without data files.
    return spark.read.schema(schema).parquet(path).count() if storage.exists(spark, path) else 0


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def load_curated(spark: SparkSession, sources: dict[str, DataFrame], target_dir: str,
                 bucket_keys: dict[str, str] | None = None, buckets: int | None = None,
                 table_prefix: str | None = None) -> DataFrame:
    """Write each source as ``cur_<name>`` below ``target_dir`` (blank strings as null,
    placeholder category rows added). A curated table that already holds rows is left
    alone, so a rerun after a stop completes only the missing tables. Each table is
    written to a staging folder and renamed into place when complete. While a source is
    empty, nothing is renamed and its catalog table points at the empty staging folder, so
    a later run can still load it.

    ``bucket_keys`` maps table names to a key column: those tables are written hash-
    bucketed and sorted on the key into ``buckets`` buckets, and, with ``table_prefix``,
    registered as bucketed catalog tables, so later joins and aggregations on that key
    between them need no shuffle."""
    bucket_keys = bucket_keys or {}
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    report = []
    for name, df in sources.items():
        curated = blank_strings_to_null(df)
        placeholders = 0
        if name == "mkt_category_names" and "mkt_products" in sources:
            extra = placeholder_categories(sources["mkt_products"], df)
            placeholders = extra.count()
            curated = curated.unionByName(extra)
        rows_read = df.count()
        path = f"{target_dir.rstrip('/')}/cur_{name}"
        key = bucket_keys.get(name)
        location, written = path, _row_count(spark, path, curated.schema)
        if written == 0:
            run = uuid.uuid4().hex[:12]
            staging = f"{target_dir.rstrip('/')}/_staging/cur_{name}-{run}"
            if key:
                # Bucketed files carry their bucket id in the file name, so they can be
                # moved and registered again under the final location.
                staging_table = f"curated_staging_{run}"
                # Rows go to the task that writes their bucket: one file for each bucket.
                (curated.repartition(n_buckets, key).write.format("parquet").bucketBy(n_buckets, key).sortBy(key)
                 .option("path", staging).saveAsTable(staging_table))
                spark.sql(f"DROP TABLE {staging_table}")
            else:
                curated.write.mode("errorifexists").parquet(staging)
            written = _row_count(spark, staging, curated.schema)
            if written == 0:
                location = staging
            elif not storage.rename(spark, staging, path):
                raise RuntimeError(f"could not publish {path}")
        if table_prefix:
            table = f"{table_prefix}{name}"
            if spark.catalog.tableExists(table):
                spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
                spark.sql(f"REFRESH TABLE {table}")
            else:
                clustered = (f" CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {n_buckets} BUCKETS"
                             if key else "")
                spark.sql(f"CREATE TABLE {table} ({_ddl(curated)}) USING parquet{clustered} LOCATION '{location}'")
        report.append((name, rows_read, placeholders, written))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, placeholder_rows bigint, "
                                         "rows_written bigint")


class CuratedTables:
    """Attribute access to curated tables registered as ``<prefix><name>`` (bucketed
    tables keep their bucketing when read by name)."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self.prefix = prefix

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.spark.table(f"{self.prefix}{name}")


# ---------------------------------------------------------------- purge with cascade

def purge_orders(orders: DataFrame, children: dict[str, DataFrame], status: str = "canceled"
                 ) -> dict[str, DataFrame]:
    """Orders with ``status`` removed, and every child row that belongs to one of them.
    Children whose order is unknown are kept (an anti join against the removed ids)."""
    removed = orders.where(F.col("order_status") == status).select("order_id").distinct()
    kept = {"mkt_orders": orders.where(~F.coalesce(F.col("order_status") == status, F.lit(False)))}
    for name, child in children.items():
        kept[name] = child.join(removed, "order_id", "left_anti")
    return kept


def publish_together(spark: SparkSession, frames: dict[str, DataFrame], base_dir: str) -> str:
    """Write all tables into one new version folder, then make it the current one with a
    single state entry, so readers see either all old or all new tables."""
    version = storage.version_path(base_dir)
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(f"{version}/{name}")
    pointer = f"{base_dir.rstrip('/')}/current"
    last = storage.latest_state(spark, pointer)
    storage.append_state(spark, pointer, {"sequence": last["sequence"] + 1 if last else 1, "version": version})
    return version


def read_current(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the version that :func:`publish_together` published last."""
    state = storage.latest_state(spark, f"{base_dir.rstrip('/')}/current")
    if state is None:
        raise ValueError(f"nothing is published in {base_dir}")
    return spark.read.parquet(f"{state['version']}/{name}")


def publish_purge(spark: SparkSession, before: dict[str, DataFrame], after: dict[str, DataFrame],
                  base_dir: str) -> DataFrame:
    """Publish all purged tables together and report their rows."""
    version = publish_together(spark, after, base_dir)
    report = []
    for name, df in before.items():
        rows_before = df.count()
        rows_after = spark.read.parquet(f"{version}/{name}").count()
        report.append((name, rows_before, rows_before - rows_after, rows_after))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint, "
                                         "rows_after bigint")


# ---------------------------------------------------------------- surrogate keys

def assign_surrogate_keys(products: DataFrame, start: int = 1) -> DataFrame:
    """Consecutive keys in product-id order plus defaults for missing attributes.

    Positions come from a range-partitioned order with per-range offsets, so the keys are
    gap-free without sending all products through one task."""
    keyed = with_position(products, [F.col("product_id").asc()], "__pos")
    return keyed.select(
        (F.lit(start) + F.col("__pos") - 1).cast("long").alias("product_key"), "product_id",
        F.coalesce("product_category_name", F.lit("unknown")).alias("product_category_name"),
        F.coalesce("product_photos_qty", F.lit(0)).cast("int").alias("product_photos_qty"))


# ---------------------------------------------------------------- stored summary

def daily_sales_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase date of delivered orders: orders, item rows, revenue and freight."""
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("rev"),
                                              F.sum("freight_value").alias("fr"))
    delivered = orders.where(F.col("order_status") == "delivered").select(
        "order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
    return (delivered.join(per_order, "order_id", "left").groupBy("purchase_date").agg(
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("items"),
        F.sum("rev").cast("decimal(22,2)").alias("revenue"),
        F.sum("fr").cast("decimal(22,2)").alias("freight")))


def rebuild_table(spark: SparkSession, df: DataFrame, name: str, base_dir: str) -> DataFrame:
    """Replace stored table ``name`` as a whole: write a new version, then swap the
    catalog entry to it. Until the next rebuild the table may be stale."""
    path = storage.write_version(df, base_dir)
    storage.publish_table(spark, name, path)
    return spark.table(name)


# ---------------------------------------------------------------- month partitions

def write_month_partitions(spark: SparkSession, orders: DataFrame, path: str, table: str,
                           keep_from: str = "2022-01") -> DataFrame:
    """Write orders partitioned by purchase month, register the table, drop partitions
    before ``keep_from`` and report rows written and kept per month."""
    staged = orders.withColumn("purchase_month", month_label("order_purchase_timestamp"))
    # Range partitioning splits a large month over several tasks; each task writes few
    # partition folders, and rows are sorted by key inside each file.
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    (staged.repartitionByRange(parts, "purchase_month", "order_id")
     .write.mode("errorifexists").partitionBy("purchase_month").parquet(path))
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    written = spark.read.parquet(path).groupBy("purchase_month").agg(F.count(F.lit(1)).alias("rows_written"))
    months = [r["partition"].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    for month in months:
        if month < keep_from:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (purchase_month='{month}')")
    after = spark.table(table).groupBy("purchase_month").agg(F.count(F.lit(1)).alias("rows_after"))
    # Reading the kept month range touches only those partitions' folders.
    kept_rows = read_month_range(spark, table, keep_from, "9999-12").count()
    if kept_rows != orders.where(month_label("order_purchase_timestamp") >= keep_from).count():
        raise RuntimeError("kept partitions do not hold the rows written for them")
    return written.join(after, "purchase_month", "left").select(
        "purchase_month", "rows_written", (F.col("purchase_month") >= keep_from).alias("kept"),
        F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"))


def read_month_range(spark: SparkSession, table: str, first: str, last: str) -> DataFrame:
    """Rows of the months ``first``..``last``; the filter is on the partition column, so
    only those partition folders are listed and read."""
    return spark.table(table).where(F.col("purchase_month").between(first, last))


# ---------------------------------------------------------------- date ranges with a catch-all

def _write_range(orders: DataFrame, base_dir: str) -> str:
    """Store one partition, divided in two by customer."""
    path = storage.version_path(base_dir)
    half = F.pmod(F.xxhash64("customer_id"), F.lit(2)).alias("customer_half")
    orders.select("*", half).write.mode("errorifexists").partitionBy("customer_half").parquet(path)
    return path


def create_ranges(spark: SparkSession, orders: DataFrame, base_dir: str, bound: str = "2022") -> None:
    """Store orders before the year ``bound`` in one partition and all others, undated ones
    included, in the catch-all ``future``."""
    early = F.coalesce(F.col("order_purchase_timestamp") < F.lit(f"{bound}-01-01").cast("timestamp_ntz"), F.lit(False))
    folders = {f"before_{bound}": _write_range(orders.where(early), base_dir), "future": _write_range(orders.where(~early), base_dir)}
    storage.append_state(spark, f"{base_dir}/current", {"sequence": 1, "folders": folders})


def split_future(spark: SparkSession, schema: T.StructType, base_dir: str, year: int = 2022) -> None:
    """Move the orders up to the end of ``year`` out of the catch-all into a partition of their
    own. Other partitions aren't touched, and readers see the old catch-all until both parts
    are complete."""
    state = storage.latest_state(spark, f"{base_dir}/current")
    future = spark.read.schema(schema).parquet(state["folders"]["future"]).select(*schema.names)
    over = F.coalesce(F.col("order_purchase_timestamp") < F.lit(f"{year + 1}-01-01").cast("timestamp_ntz"), F.lit(False))
    parts = {str(year): _write_range(future.where(over), base_dir), "future": _write_range(future.where(~over), base_dir)}
    storage.append_state(spark, f"{base_dir}/current", {"sequence": state["sequence"] + 1, "folders": state["folders"] | parts})


def range_counts(spark: SparkSession, schema: T.StructType, base_dir: str, stage: str) -> DataFrame:
    """Rows of each current partition, as stored."""
    folders = storage.latest_state(spark, f"{base_dir}/current")["folders"]
    return union_all([spark.read.schema(schema).parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(stage).alias("stage"), F.lit(name).alias("partition_name"), "row_count") for name, path in folders.items()])


# ---------------------------------------------------------------- import of raw text

TEXT_TIMESTAMP = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.TimestampNTZType):
        return F.when(text.rlike(f"^{TEXT_TIMESTAMP}$"), text.try_cast(kind))
    return text if isinstance(kind, T.StringType) else text.try_cast(kind)


def import_text(raw: DataFrame, schema: T.StructType, name: str, base_dir: str) -> DataFrame:
    """Give a table of text columns the types of ``schema`` and store it in ``base_dir``/name.

    Empty text becomes null. So does text that doesn't fit its type, which is also kept in
    ``base_dir``/failed/name with its column. Reports blank, failed and typed values per
    column; all are counted in one pass."""
    text = {f.name: F.when(F.col(f.name) != "", F.col(f.name)) for f in schema.fields}
    typed = {f.name: _typed(text[f.name], f.dataType) for f in schema.fields}
    failed = {c: text[c].isNotNull() & typed[c].isNull() for c in text}
    raw.select(*[typed[c].alias(c) for c in typed]).write.mode("errorifexists").parquet(f"{base_dir}/{name}")
    raw.select(F.explode(F.array(*[F.when(failed[c], F.struct(
        F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("raw_text"))) for c in text])).alias("f")).where(
        "f IS NOT NULL").select("f.*").write.mode("errorifexists").parquet(f"{base_dir}/failed/{name}")
    counts = raw.agg(F.count(F.lit(1)).alias("row_count"), *[F.struct(
        F.lit(c).alias("column_name"), F.count_if(text[c].isNull()).alias("blank"), F.count_if(failed[c]).alias("failed"),
        F.count(typed[c]).alias("typed")).alias(f"__{c}") for c in text])
    return counts.select("row_count", F.explode(F.array(*[f"__{c}" for c in text])).alias("c")).select(
        F.lit(name).alias("table_name"), "c.column_name", "row_count", "c.blank", "c.failed", "c.typed")


# ---------------------------------------------------------------- incremental extract

def incremental_copy(spark: SparkSession, source: DataFrame, ts_column: str, target_dir: str,
                     state_dir: str, cutoff: str | None = None) -> dict:
    """Copy rows with ``mark < ts <= cutoff`` into ``target_dir`` and then record the
    cutoff as the new mark.

    The cut-off is recorded before anything is copied. Each run's rows go to a folder named
    by its range, renamed into place only when complete; the mark is recorded after that. A
    run after a stop first completes the range that was under way, up to its own cut-off,
    and then copies what came later, so nothing is copied twice or left out."""
    state = storage.latest_state(spark, state_dir)
    if state and state.get("under_way"):
        done = _copy_range(spark, source, ts_column, target_dir, state_dir, state, state["under_way"])
        more = incremental_copy(spark, source, ts_column, target_dir, state_dir, cutoff)
        return {"mark": more["mark"], "copied": done["copied"] + more["copied"]}
    mark = state["mark"] if state else None
    if cutoff is None:
        latest = source.agg(F.max(ts_column)).first()[0]
        cutoff = latest.isoformat(sep=" ") if latest is not None else None
    if cutoff is None:
        return {"mark": mark, "copied": 0}
    state = {"sequence": (state["sequence"] if state else 0) + 1, "mark": mark, "under_way": cutoff}
    storage.append_state(spark, state_dir, state)
    return _copy_range(spark, source, ts_column, target_dir, state_dir, state, cutoff)


def _copy_range(spark: SparkSession, source: DataFrame, ts_column: str, target_dir: str, state_dir: str,
                state: dict, cutoff: str) -> dict:
    """Copy the rows after the state's mark up to ``cutoff`` unless they are in place, then
    record the cut-off as the new mark."""
    mark = state["mark"]
    ts = F.col(ts_column)
    cond = ts <= F.lit(cutoff).cast("timestamp_ntz")
    if mark is not None:
        cond = cond & (ts > F.lit(mark).cast("timestamp_ntz"))
    token = f"{(mark or 'start').replace(' ', 'T').replace(':', '')}_{cutoff.replace(' ', 'T').replace(':', '')}"
    batch_dir = f"{target_dir.rstrip('/')}/run={token}"
    copied = 0
    if not storage.exists(spark, batch_dir):
        staging = f"{target_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
        source.where(cond).write.mode("errorifexists").parquet(staging)
        if not storage.rename(spark, staging, batch_dir):
            raise RuntimeError(f"could not publish {batch_dir}")
        copied = spark.read.parquet(batch_dir).count()
    storage.append_state(spark, state_dir, {"sequence": state["sequence"] + 1, "mark": cutoff})
    return {"mark": cutoff, "copied": copied}


def read_incremental_target(spark: SparkSession, target_dir: str, columns: list[str]) -> DataFrame:
    """The copied rows of an incremental target, without the run folders' partition column."""
    return spark.read.parquet(target_dir).select(*columns)


# ---------------------------------------------------------------- staged merge

def validate_staged(staged: DataFrame, statuses: tuple[str, ...]) -> DataFrame:
    """Adds ``reject_reason``: the first failing rule, null when the row is valid."""
    reason = (F.when(F.col("order_id").isNull(), "null order_id")
              .when(F.col("order_purchase_timestamp").isNull(), "null order_purchase_timestamp")
              .when(~F.coalesce(F.col("order_status").isin(*statuses), F.lit(False)), "unknown order_status"))
    return staged.withColumn("reject_reason", reason)


def merge_staged(target: DataFrame, staged: DataFrame, key: str, statuses: tuple[str, ...]
                 ) -> tuple[DataFrame, DataFrame]:
    """(merged table, quarantined staged rows with reason): target rows whose key is not
    staged, plus every valid staged row (an upsert by key)."""
    checked = validate_staged(staged, statuses)
    valid = checked.where(F.col("reject_reason").isNull()).select(*target.columns)
    quarantine = checked.where(F.col("reject_reason").isNotNull())
    merged = target.join(valid.select(key), key, "left_anti").unionByName(valid)
    return merged, quarantine


# ---------------------------------------------------------------- statistics

def month_skew(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item rows per purchase month (items without an order in a null month), each
    month's share and its ratio to the mean month."""
    months = orders.select("order_id", month_label("order_purchase_timestamp").alias("purchase_month"))
    per_month = (items.select("order_id").join(months, "order_id", "left")
                 .groupBy("purchase_month").agg(F.count(F.lit(1)).alias("rows")))
    total = per_month.select(F.sum("rows")).scalar()
    groups = per_month.select(F.count(F.lit(1))).scalar()
    return per_month.select(
        "purchase_month", "rows", percent(F.col("rows"), total).alias("share_percent"),
        F.try_divide(F.col("rows").cast("double"), total.cast("double") / groups.cast("double"))
        .alias("skew_ratio"))


def analyze_table(spark: SparkSession, name: str, columns: list[str]) -> DataFrame:
    """Collect table and column statistics for the cost-based optimizer; returns the
    table-level statistics line as Spark records it."""
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS {', '.join(columns)}")
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Statistics")


# ---------------------------------------------------------------- compaction

def compact(spark: SparkSession, df: DataFrame, input_bytes: int, target_dir: str,
            order: list[str], target_bytes: int = 128 * 1024 * 1024) -> str:
    """Rewrite ``df`` as about ``input_bytes / target_bytes`` files of similar size,
    range-partitioned on ``order`` so each file holds a sorted key range (which also lets
    readers skip files by their min/max statistics). Returns the new version folder."""
    files = max(1, math.ceil(input_bytes / target_bytes))
    path = storage.version_path(target_dir)
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.mode(
        "errorifexists").parquet(path)
    return path


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union of frames by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
