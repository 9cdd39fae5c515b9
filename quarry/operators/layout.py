"""Tables and their physical layout: managed and external tables, views, partitions,
buckets, set-based updates and deletes, key assignment, audits and normalisation.

Parquet tables have no row-level UPDATE/DELETE, so changes return the new snapshot as a
DataFrame for the caller to write as a new version (see :mod:`quarry.sources.storage`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import materialize, with_position


def create_table_as(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Managed snapshot table; dropping it removes its data."""
    df.write.format(fmt).mode("errorifexists").saveAsTable(name)


def external_table(spark: SparkSession, name: str, schema: str, path: str, fmt: str = "parquet",
                   options: dict | None = None, partition_by: list[str] | None = None) -> None:
    """Register existing files as a table; dropping it keeps the files. Partitioned
    folders (``col=value``) are registered with their partitions."""
    opts = ", ".join(f"'{k}' '{v}'" for k, v in (options or {}).items())
    parts = f"PARTITIONED BY ({', '.join(partition_by)}) " if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({schema}) USING {fmt} "
              + (f"OPTIONS ({opts}) " if opts else "") + parts + f"LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def load_table(df: DataFrame, name: str, mode: str = "append") -> bool:
    """Load rows into an existing table: 'append', 'overwrite' (truncate and reload) or
    'if_empty' (load only when the table holds no rows). Returns whether rows were loaded."""
    spark = df.sparkSession
    if mode == "if_empty":
        if not spark.table(name).isEmpty():
            return False
        df.write.insertInto(name)
        return True
    df.write.insertInto(name, overwrite=(mode == "overwrite"))
    return True


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """A stored query that always reflects the current rows of its tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def temp_table(df: DataFrame, name: str) -> DataFrame:
    """Materialise a result once for reuse across statements in the session: written
    below the shared checkpoint folder (survives executor loss, cuts the lineage) and
    registered as a view."""
    fixed = materialize(df)
    fixed.createOrReplaceTempView(name)
    return fixed


def data_dictionary(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Tables, views and their columns with types, as a table."""
    rows = []
    for t in spark.catalog.listTables(database):
        full = f"{t.database}.{t.name}" if t.database else t.name
        for c in spark.catalog.listColumns(full):
            rows.append((t.database, t.name, t.tableType, c.name, c.dataType, c.nullable, c.isPartition))
    return spark.createDataFrame(rows, "database string, table_name string, table_type string, column_name string, "
                                       "data_type string, nullable boolean, is_partition boolean")


def range_label(column: Column, bounds: list, labels: list[str], catch_all: str = "p_max") -> Column:
    """Partition label from exclusive upper ``bounds``; values past the last bound (and
    nulls) go to ``catch_all``."""
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(column < F.lit(bound), F.lit(label)) if expr is None else expr.when(column < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(catch_all)) if expr is not None else F.lit(catch_all)


def list_label(column: Column, groups: dict[str, list]) -> Column:
    """Partition label from value lists; a value in no list fails the job."""
    mapping = F.create_map(*[x for label, values in groups.items() for v in values for x in (F.lit(v), F.lit(label))])
    label = F.try_element_at(mapping, column)
    return F.coalesce(label, F.raise_error(F.concat(F.lit("value has no partition: "), column.cast("string"))))


def write_partitioned(df: DataFrame, path: str, partition: Column, name: str = "part",
                      sort: list[str] | None = None) -> None:
    """Write with a derived partition column; rows are range-partitioned on the partition
    label (and ``sort``), so each task writes one or few partition folders."""
    staged = df.withColumn(name, partition)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    staged.repartitionByRange(parts, name, *(sort or [])).write.mode("errorifexists").partitionBy(name).parquet(path)


def bucket_table(df: DataFrame, name: str, keys: list[str], n: int, partition_by: list[str] | None = None,
                 sort_by: list[str] | None = None) -> None:
    """Hash-bucketed catalog table (optionally inside partitions), so later joins and
    aggregations on ``keys`` with the same bucket count need no shuffle."""
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.bucketBy(n, *keys)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.saveAsTable(name)


def read_partitions(spark: SparkSession, table: str, column: str, values: list | None = None,
                    lo=None, hi=None) -> DataFrame:
    """Rows of the named partitions or of a half-open [lo, hi) range; the predicate is on
    the partition column, so only matching folders are listed and read."""
    df = spark.table(table)
    if values is not None:
        return df.where(F.col(column).isin(values))
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(column) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(column) < F.lit(hi))
    return df.where(cond)


def drop_partitions(spark: SparkSession, table: str, column: str, values: list) -> None:
    """Retention: remove the given partitions from the table."""
    for v in values:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column}='{v}')")


def relayout_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   buckets: tuple[int, list[str]] | None = None, name: str | None = None) -> int:
    """Rewrite a table with a new layout (other partition columns, a new bucket count,
    or none) to a new location; returns the rows written so the caller can check that
    no row was gained or lost before switching readers over."""
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if buckets:
        writer = writer.bucketBy(buckets[0], *buckets[1]).option("path", path)
        writer.saveAsTable(name or f"relayout_{abs(hash(path))}")
    else:
        writer.save(path)
    return df.sparkSession.read.parquet(path).count()


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """The table with ``assignments`` applied to rows where ``cond`` holds (null counts
    as false), as a new snapshot."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column, key: str | None = None,
                 children: dict[str, DataFrame] | None = None, cascade: bool = True
                 ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(kept parent rows, children): children of deleted parents are removed (cascade)
    or, with ``cascade=False``, the job fails if any exist (restrict)."""
    hit = F.coalesce(cond, F.lit(False))
    kept = df.where(~hit)
    if not children:
        return kept, {}
    removed = df.where(hit).select(key).distinct()
    out = {}
    for name, child in children.items():
        if cascade:
            out[name] = child.join(removed, key, "left_anti")
        else:
            orphans = child.join(removed, key, "left_semi").select(F.count(F.lit(1))).scalar()
            out[name] = child.where(F.coalesce(F.when(orphans > 0, F.raise_error(
                F.lit(f"rows of {name} still reference deleted keys"))).cast("boolean"), F.lit(True)))
    return kept, out


def insert_missing(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target plus the source rows whose key is absent from it."""
    return target.unionByName(source.join(target.select(*keys), keys, "left_anti"))


def assign_keys(df: DataFrame, order: list[Column], start: int = 1, name: str = "key",
                defaults: dict | None = None) -> DataFrame:
    """Increasing, gap-free surrogate keys in ``order`` plus column defaults."""
    keyed = with_position(df, order, "__pos").withColumn(name, F.col("__pos") + F.lit(start - 1)).drop("__pos")
    return keyed.fillna(defaults) if defaults else keyed


def audit_changes(old: DataFrame, new: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Old and new value of ``column`` for keys present in both whose value changed."""
    o = old.select(*keys, F.col(column).alias(f"old_{column}"))
    n = new.select(*keys, F.col(column).alias(f"new_{column}"))
    return o.join(n, keys).where(~F.col(f"old_{column}").eqNullSafe(F.col(f"new_{column}")))


def attribute_history(changes: DataFrame, key: str, ts: str, column: str) -> DataFrame:
    """Validity intervals of an attribute: a new interval starts whenever the value
    differs from the previous observation; valid_to is the next interval's start."""
    from pyspark.sql import Window
    w = Window.partitionBy(key).orderBy(ts)
    flagged = changes.select(key, ts, column).withColumn(
        "__changed", ~F.coalesce(F.lag(column).over(w).eqNullSafe(F.col(column)), F.lit(False)))
    starts = flagged.where("__changed").drop("__changed")
    w2 = Window.partitionBy(key).orderBy(ts)
    return starts.select(key, column, F.col(ts).alias("valid_from"),
                         F.lead(ts).over(w2).alias("valid_to"))


def curate(raw: DataFrame, types: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Raw text columns to typed columns: blanks become null, failed casts become null
    and are counted per column. Returns (typed rows, failed-cast counts)."""
    cleaned = {c: F.nullif(F.trim(F.col(c)), F.lit("")) for c in raw.columns}
    typed = raw.select(*[(cleaned[c].try_cast(types[c]) if c in types else cleaned[c]).alias(c)
                         for c in raw.columns])
    failures = raw.agg(*[F.count_if(cleaned[c].isNotNull() & cleaned[c].try_cast(t).isNull()).alias(c)
                         for c, t in types.items()])
    return typed, failures


def union_tables(frames: list[DataFrame]) -> DataFrame:
    """Union of frames by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
