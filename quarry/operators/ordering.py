"""Global order without a single-partition window.

A window without ``partitionBy`` moves every row to one task. For entity-grain
positions (ranks of millions of sellers, surrogate keys, change sequence numbers) this
module instead range-partitions the rows on the order keys, sorts inside each range,
writes that layout once, counts the rows (and optionally sums measures) per range, and
turns those per-range totals into offsets with a window over the ranges themselves.

Ranges are the session's shuffle partitions, which adaptive execution joins by the bytes
that were really written, so a small input gets few ranges after any number of joins. The
per-range table has one row per range, which bounds the size of its broadcast; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_work_dir

_PID, _MID = "__range_id", "__row_in_range"

def range_layout(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, tagged with their range id
    (``__range_id``) and a per-range increasing row id (``__row_in_range``).

    The tagged rows are written once as Parquet below the shared checkpoint folder and
    read back: the ids become plain columns, so later passes need no particular physical
    layout, the input is computed exactly once (an eager ``checkpoint()`` would compute
    it twice), and the result survives the loss of an executor."""
    spark = df.sparkSession
    path = new_work_dir(spark, "layout")
    (df.repartitionByRange(*order)
     .sortWithinPartitions(*order)
     .withColumn(_PID, F.spark_partition_id())
     .withColumn(_MID, F.monotonically_increasing_id())
     .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table below the shared checkpoint folder and
    read it back, so every later use sees the same values and the lineage is cut."""
    path = new_work_dir(df.sparkSession, "materialized")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  running: dict[str, Column] | None = None) -> DataFrame:
    """Add a 1-based position in the total order ``order`` (which must break all ties).

    ``running`` maps output names to numeric columns whose running sum in that order is
    also added (sum of all rows up to and including the current one). Decimal sums stay
    exact: the within-range part is a window over one range, the carry-in from earlier
    ranges comes from the per-range totals.
    """
    running = running or {}
    measures = {f"__m{i}": expr for i, expr in enumerate(running.values())}
    staged = df.select("*", *[expr.alias(alias) for alias, expr in measures.items()])
    laid = range_layout(staged, order)

    per_range = laid.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_MID).alias("__first"),
        *[F.sum(alias).alias(f"{alias}_total") for alias in measures])
    # One row per range (at most the session's shuffle partitions): earlier ranges' totals are the offsets.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        _PID, "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__row_offset"),
        *[F.coalesce(F.sum(f"{alias}_total").over(before), F.lit(0)).alias(f"{alias}_offset")
          for alias in measures])
    joined = laid.join(F.broadcast(offsets), _PID)
    result = joined.withColumn(
        name, (F.col("__row_offset") + F.col(_MID) - F.col("__first") + 1).cast("long"))
    if measures:
        within = Window.partitionBy(_PID).orderBy(_MID).rowsBetween(Window.unboundedPreceding, 0)
        for out_name, alias in zip(running, measures):
            result = result.withColumn(out_name, F.sum(alias).over(within) + F.col(f"{alias}_offset"))
    helpers = [_PID, _MID, "__first", "__row_offset", *measures, *[f"{a}_offset" for a in measures]]
    return result.drop(*helpers)


def with_neighbours(df: DataFrame, order: list[Column], columns: list[str], position: str) -> DataFrame:
    """Add each row's ``position`` (from 1) in the total order ``order`` and, as structs of
    ``columns``, the row before it (``previous``) and after it (``next``), null at the ends.

    Neighbours come from a window inside each range. Only the first and last row of a range
    have theirs elsewhere; these edge rows, two a range, are carried across."""
    laid = range_layout(df, order)
    row = F.struct(*columns)
    per_range = laid.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"), F.min(_MID).alias("__first"),
                                       F.min_by(row, _MID).alias("__head"), F.max_by(row, _MID).alias("__tail"))
    ranges = Window.orderBy(_PID)
    edges = per_range.select(
        _PID, "__first", F.lag("__tail").over(ranges).alias("__before"), F.lead("__head").over(ranges).alias("__after"),
        F.coalesce(F.sum("__n").over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__row_offset"))
    inside = Window.partitionBy(_PID).orderBy(_MID)
    near = laid.withColumn("previous", F.lag(row).over(inside)).withColumn("next", F.lead(row).over(inside))
    return near.join(F.broadcast(edges), _PID).withColumns({
        "previous": F.coalesce("previous", "__before"), "next": F.coalesce("next", "__after"),
        position: (F.col("__row_offset") + F.col(_MID) - F.col("__first") + 1).cast("long")}).drop(
        _PID, _MID, "__first", "__before", "__after", "__row_offset")


def with_dense_rank(df: DataFrame, value: str, descending: bool = True,
                    name: str = "dense_rank") -> DataFrame:
    """Dense rank of ``value`` over all rows (equal values share a rank, no gaps).

    Ranks are positions of the distinct values, so only the distinct values are ordered;
    the result joins back on the value. ``df`` is materialised first so both sides of
    that join see the same values (a floating-point sum recomputed in another order can
    differ in its last bits).
    """
    fixed = materialize(df)
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    distinct = fixed.select(value).distinct()
    ranked = with_position(distinct, [key], name).withColumn(name, F.col(name).cast("int"))
    ranked = ranked.withColumnRenamed(value, "__value")
    return fixed.join(ranked, on=F.col(value).eqNullSafe(F.col("__value")), how="inner").drop("__value")


def with_rank_stats(df: DataFrame, value: str, tiebreak: list[Column], descending: bool = True,
                    position: str = "position") -> DataFrame:
    """Add ``position`` (row number in value order, ties by ``tiebreak``) plus, per row,
    ``__first_pos`` and ``__last_pos``: the first and last position among rows with an
    equal value. From these, rank = first, cume_dist = last / n, and so on.
    """
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    positioned = with_position(df, [key, *tiebreak], position)
    bounds = (positioned.groupBy(F.col(value).alias("__value"))
              .agg(F.min(position).alias("__first_pos"), F.max(position).alias("__last_pos")))
    return positioned.join(bounds, on=F.col(value).eqNullSafe(F.col("__value")),
                           how="inner").drop("__value")
