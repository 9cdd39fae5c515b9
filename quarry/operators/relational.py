"""Relational building blocks shared by the reports.

Each helper is a short composition of DataFrame operations, chosen so the plan scales:
aggregate children to the parent's grain before joining, use ``max_by`` aggregates rather
than a sort per key, and compute within-group ranks on a range-partitioned global order
so that one huge group never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import with_position


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating nulls as equal, keeping one copy of each key column."""
    renamed = right.select(*[F.col(f"`{c}`").alias(f"__right_{c}") if c in keys else F.col(f"`{c}`")
                             for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__right_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(renamed, on=cond, how=how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(F.col(k), F.col(f"__right_{k}")))
    return joined.drop(*[f"__right_{k}" for k in keys])


def latest_per_key(df: DataFrame, key: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """For each key, the values of ``columns`` on the row with the largest ``order`` tuple.

    Uses ``max_by`` over a struct, an aggregate with map-side partial results, instead of
    a window sort per key.
    """
    rank = F.struct(*[F.col(c) for c in order])
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), rank).alias("__picked")
    return df.groupBy(*key).agg(picked).select(*key, *[F.col(f"__picked.{c}").alias(c) for c in columns])


def top_rows(df: DataFrame, order: list[Column], k: int, position: str | None = None) -> DataFrame:
    """The first ``k`` rows in a total order, optionally numbered 1..k.

    ``orderBy().limit()`` plans as a top-k per partition followed by one merge of at most
    k rows per partition, so no full sort or single-partition window is needed; the
    numbering runs over the k survivors only.
    """
    head = df.orderBy(*order).limit(k)
    if position is None:
        return head
    from pyspark.sql import Window
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def group_ranks(df: DataFrame, group: list[str], value: str, tiebreak: list[Column],
                descending: bool = True) -> DataFrame:
    """Within-group row number, rank, dense rank and group size for ``value``.

    Adds ``row_number``, ``rank``, ``dense_rank`` (ints) and ``group_rows``, plus
    ``value_last`` (last row number among rows with an equal value, for cume_dist).
    Positions come from one range-partitioned global order (groups first), so a group
    holding a third of all rows is still spread over many tasks.
    """
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    gkeys = [F.col(g).asc_nulls_first() for g in group]
    rows = with_position(df, [*gkeys, key, *tiebreak], "__pos")
    # Everything per (group, value) and per group is assembled on the small tables first;
    # the row set is joined once, at the end.
    value_bounds = rows.groupBy(*group, value).agg(F.min("__pos").alias("__vfirst"),
                                                   F.max("__pos").alias("__vlast"),
                                                   F.count(F.lit(1)).alias("__vrows"))
    # Distinct values in order: __vfirst is unique per value and follows (group, value).
    dense = with_position(value_bounds, [*gkeys, F.col("__vfirst").asc()], "__dpos")
    per_group = dense.groupBy(*group).agg(F.min("__vfirst").alias("__gfirst"),
                                          F.min("__dpos").alias("__dfirst"),
                                          F.sum("__vrows").alias("group_rows"))
    per_value = join_null_safe(dense, per_group, group)
    out = join_null_safe(rows, per_value, [*group, value])
    return (out
            .withColumn("row_number", (F.col("__pos") - F.col("__gfirst") + 1).cast("int"))
            .withColumn("rank", (F.col("__vfirst") - F.col("__gfirst") + 1).cast("int"))
            .withColumn("dense_rank", (F.col("__dpos") - F.col("__dfirst") + 1).cast("int"))
            .withColumn("value_last", (F.col("__vlast") - F.col("__gfirst") + 1).cast("long"))
            .withColumn("group_rows", F.col("group_rows").cast("long"))
            .drop("__pos", "__gfirst", "__vfirst", "__vlast", "__vrows", "__dpos", "__dfirst"))


def multiset_difference_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: rows of ``a``, rows of ``b``, and rows only in each, counting copies.

    Nulls compare equal. Computed with one full outer join of per-row counts, which is a
    single shuffle on the row values rather than two ``exceptAll`` passes.
    """
    cols = a.columns
    ca = a.groupBy(*cols).agg(F.count(F.lit(1)).alias("__na"))
    cb = b.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("__nb"))
    joined = join_null_safe(ca, cb, cols, how="full")
    na, nb = F.coalesce(F.col("__na"), F.lit(0)), F.coalesce(F.col("__nb"), F.lit(0))
    return joined.agg(
        F.coalesce(F.sum(na), F.lit(0)).cast("long").alias("rows_a"),
        F.coalesce(F.sum(nb), F.lit(0)).cast("long").alias("rows_b"),
        F.coalesce(F.sum(F.greatest(na - nb, F.lit(0))), F.lit(0)).cast("long").alias("only_in_a"),
        F.coalesce(F.sum(F.greatest(nb - na, F.lit(0))), F.lit(0)).cast("long").alias("only_in_b"),
    )


def ntile_of_position(position: Column, total: Column, n: int) -> Column:
    """Band 1..n of a 1-based position when ``total`` rows are split into n groups whose
    sizes differ by at most one, larger groups first (the SQL NTILE rule)."""
    base = F.floor(total / F.lit(n))
    extra = total - base * F.lit(n)
    big = base + 1
    in_big = position <= extra * big
    return F.when(in_big, F.floor((position - 1) / big) + 1).otherwise(
        extra + F.floor((position - extra * big - 1) / base) + 1).cast("int")
