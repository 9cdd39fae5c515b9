"""Row filters, code mapping, missing values, sampling, paging, pivots and explodes.

Most of these are one or two DataFrame calls; they exist so the rules that are easy to
get wrong (null handling in CASE and clipping, strict pivots, parallel-array explodes,
reproducible samples) are written once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import with_position


def optional_filter(spark: SparkSession, view: str, column: str, value) -> DataFrame:
    """Rows of temp view ``view`` where ``column`` equals a bound parameter; a null
    parameter means no filter. The value is bound, never pasted into the SQL text."""
    return spark.sql(f"SELECT * FROM {view} WHERE :v IS NULL OR {column} = :v", args={"v": value})


def map_codes(df: DataFrame, column: str, mapping: dict, default=None, output: str | None = None) -> DataFrame:
    """Simple CASE: replace codes by labels from ``mapping``; unknown codes get ``default``."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    label = F.coalesce(F.try_element_at(lookup, F.col(column)), F.lit(default))
    return df.withColumn(output or column, label)


def classify(df: DataFrame, rules: list[tuple[Column, object]], default, output: str) -> DataFrame:
    """Searched CASE: the first rule whose condition holds gives the label."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(output, expr.otherwise(F.lit(default)) if expr is not None else F.lit(default))


def handle_missing(df: DataFrame, fill: dict | None = None, drop_subset: list[str] | None = None,
                   nan_as_null: bool = True) -> DataFrame:
    """Fill nulls (and NaN in float columns) per column, then drop rows still missing
    values in ``drop_subset``."""
    out = df
    if nan_as_null:
        for name, dtype in df.dtypes:
            if dtype in ("double", "float"):
                out = out.withColumn(name, F.nanvl(F.col(name), F.lit(None)))
    if fill:
        out = out.fillna(fill)
    if drop_subset:
        out = out.dropna(subset=drop_subset)
    return out


def clip(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Bound values to [lo, hi]; nulls stay null (``greatest(NULL, 0)`` would give 0)."""
    c = F.col(column)
    bounded = c
    if lo is not None:
        bounded = F.when(c < lo, F.lit(lo)).otherwise(bounded)
    if hi is not None:
        bounded = F.when(c > hi, F.lit(hi)).otherwise(bounded)
    return df.withColumn(column, F.when(c.isNull(), c).otherwise(bounded))


def drop_duplicates(df: DataFrame, subset: list[str] | None = None, keep: str = "any",
                    order: list[Column] | None = None) -> DataFrame:
    """Distinct rows, or one row per ``subset`` key: 'first' or 'last' in ``order``."""
    if subset is None:
        return df.distinct()
    if keep == "any" or not order:
        return df.dropDuplicates(subset)
    packed = F.struct(*[F.col(c) for c in df.columns])
    chooser = F.min_by if keep == "first" else F.max_by
    picked = df.groupBy(*subset).agg(chooser(packed, F.struct(*order)).alias("__row"))
    return picked.select("__row.*")


def assign_batches(df: DataFrame, order: list[Column], size: int, name: str = "batch") -> DataFrame:
    """Consecutive batches of ``size`` rows in ``order`` (the last may be short)."""
    return with_position(df, order, "__pos").withColumn(
        name, F.floor((F.col("__pos") - 1) / F.lit(size)).cast("long") + 1).drop("__pos")


def pivot(df: DataFrame, index: list[str], column: str, value: str, values: list,
          strict: bool = False) -> DataFrame:
    """Long to wide with one column per listed value. The summing form adds values and
    fills 0; the strict form fails when a cell would hold more than one row."""
    grouped = df.groupBy(*index).pivot(column, values)
    if not strict:
        return grouped.agg(F.sum(value)).fillna(0, subset=[str(v) for v in values])
    checked = df.groupBy(*index, column).agg(F.count(F.lit(1)).alias("__n"))
    guard = checked.select(F.max("__n")).scalar()
    return grouped.agg(F.first(value)).where(
        F.coalesce(F.when(guard > 1, F.raise_error(F.lit("pivot cell holds more than one row"))).cast("boolean"),
                   F.lit(True)))


def unpivot(df: DataFrame, ids: list[str], columns: list[str], variable: str = "variable",
            value: str = "value") -> DataFrame:
    """Wide to long: one row per id and listed column."""
    return df.unpivot(ids, columns, variable, value)


def transpose(summary: DataFrame, index: str) -> DataFrame:
    """Swap the axes of a small aggregated table (one row per ``index`` value)."""
    return summary.transpose(F.col(index))


def explode_items(df: DataFrame, column: str, keep_empty: bool = True) -> DataFrame:
    """One row per array element; rows with empty or null arrays are kept (as one null
    element) unless ``keep_empty`` is false."""
    fn = F.explode_outer if keep_empty else F.explode
    return df.select(*[c for c in df.columns if c != column], fn(column).alias(column))


def explode_paired(df: DataFrame, columns: list[str]) -> DataFrame:
    """Explode parallel arrays together; their lengths must match (Spark's ``arrays_zip``
    would pad the shorter with nulls, so a mismatch is an error here)."""
    sizes = [F.size(c) for c in columns]
    same = reduce(lambda a, b: a & b, [s == sizes[0] for s in sizes[1:]], F.lit(True))
    guarded = df.where(F.coalesce(F.when(~same, F.raise_error(
        F.lit("paired arrays differ in length"))).cast("boolean"), F.lit(True)))
    others = [c for c in df.columns if c not in columns]
    return guarded.select(*others, F.inline(F.arrays_zip(*columns)))
