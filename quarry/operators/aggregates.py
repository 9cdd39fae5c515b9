"""Aggregations beyond a plain ``groupBy().agg``: null-aware distinct counts, filtered
and conditional measures, ratios, frequency tables, modes, first values, collections,
declared categories, crosstabs, exact quantiles, descriptions, boolean reductions,
histograms and calendar buckets.

All are single aggregations (map-side partial results, then one shuffle on the keys);
exact quantiles keep a value-count map per group, which is small for the low-cardinality
measures they are used on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import exact_mean


def count_distinct(df: DataFrame, columns: list[str], include_null: bool = False,
                   by: list[str] | None = None) -> DataFrame:
    """Exact distinct counts per column; with ``include_null`` a null counts as one value."""
    measures = []
    for c in columns:
        n = F.count_distinct(c)
        if include_null:
            n = n + F.max(F.col(c).isNull().cast("int"))
        measures.append(n.alias(f"{c}_distinct"))
    return df.groupBy(*(by or [])).agg(*measures)


def conditional_agg(df: DataFrame, keys: list[str], cases: dict[str, tuple[str, Column, str]]) -> DataFrame:
    """Several conditional measures in one scan: name -> (kind, condition, column) with
    kind 'count', 'sum' or 'mean'."""
    measures = []
    for name, (kind, cond, column) in cases.items():
        if kind == "count":
            measures.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(name))
        elif kind == "sum":
            measures.append(F.sum(F.when(cond, F.col(column))).alias(name))
        else:
            measures.append(F.avg(F.when(cond, F.col(column))).alias(name))
    return df.groupBy(*keys).agg(*measures)


def filtered_agg(df: DataFrame, column: str, filters: list[Column]) -> DataFrame:
    """Rows passing every filter, with the numeric values among them: count of passing
    rows, sum (0 when empty), min, max and mean (null when empty). Non-numeric text is
    skipped."""
    keep = reduce(lambda a, b: a & b, filters, F.lit(True))
    v = F.col(column).cast("string").try_cast("double")
    passing = df.where(keep)
    return passing.agg(F.count(F.lit(1)).alias("count"), F.coalesce(F.sum(v), F.lit(0.0)).alias("sum"),
                       F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("mean"))


def ratio_agg(df: DataFrame, keys: list[str], numerator: str, denominator: str) -> DataFrame:
    """Ratio of sums and mean of per-row ratios (rows with a zero denominator skipped)."""
    return df.groupBy(*keys).agg(
        F.try_divide(F.sum(numerator).cast("double"), F.sum(denominator).cast("double")).alias("ratio_of_sums"),
        F.avg(F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double")))
        .alias("mean_of_ratios"))


def value_counts(df: DataFrame, column: str, keep_null: bool = True) -> DataFrame:
    """Frequency table of one column (nulls as a value unless dropped)."""
    rows = df if keep_null else df.where(F.col(column).isNotNull())
    return rows.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def group_mode(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Most frequent non-null value per group; the smallest wins ties."""
    return df.groupBy(*keys).agg(F.mode(column, deterministic=True).alias(f"{column}_mode"))


def group_first(df: DataFrame, keys: list[str], column: str, order: str, last: bool = False) -> DataFrame:
    """The value at the smallest (or largest) ``order`` per group."""
    fn = F.max_by if last else F.min_by
    return df.groupBy(*keys).agg(fn(column, order).alias(column))


def group_collect(df: DataFrame, keys: list[str], column: str, how: str = "list",
                  separator: str = ",") -> DataFrame:
    """Per group: sorted 'list', sorted distinct 'set', or a 'joined' string of the
    sorted distinct values. Meant for groups of bounded size."""
    if how == "list":
        value = F.sort_array(F.collect_list(column))
    elif how == "set":
        value = F.sort_array(F.collect_set(column))
    else:
        value = F.array_join(F.sort_array(F.collect_set(F.col(column).cast("string"))), separator)
    return df.groupBy(*keys).agg(value.alias(column))


def group_all_categories(df: DataFrame, domain: DataFrame, column: str) -> DataFrame:
    """Counts per declared category, including declared categories never seen (0)."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return domain.select(column).distinct().join(counts, column, "left").select(
        column, F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def crosstab(df: DataFrame, row: str, col: str, value: str | None = None, margins: bool = True,
             label: str = "All") -> DataFrame:
    """Long-form count (or sum of ``value``) matrix with 'All' row and column totals."""
    measure = F.count(F.lit(1)) if value is None else F.sum(value)
    grouped = df.cube(row, col) if margins else df.groupBy(row, col)
    out = grouped.agg(measure.alias("value"), F.grouping(row).alias("__gr"), F.grouping(col).alias("__gc"))
    return out.select(
        F.when(F.col("__gr") == 1, F.lit(label)).otherwise(F.col(row).cast("string")).alias(row),
        F.when(F.col("__gc") == 1, F.lit(label)).otherwise(F.col(col).cast("string")).alias(col), "value")


def quantiles(df: DataFrame, column: str, probs: list[float], by: list[str] | None = None,
              exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Linearly interpolated exact quantiles, or ``percentile_approx`` with the given
    accuracy (bounded memory per group) when ``exact`` is false."""
    v = F.col(column).cast("double")
    agg = F.percentile(v, probs) if exact else F.percentile_approx(v, probs, accuracy)
    out = df.groupBy(*(by or [])).agg(agg.alias("__q"))
    return out.select(*(by or []), *[F.col("__q")[i].alias(f"p{int(round(p * 100)):02d}")
                                      for i, p in enumerate(probs)])


def any_all(df: DataFrame, flags: list[str]) -> DataFrame:
    """Down the rows: any and all per flag; across the columns: any and all per row,
    summarised as counts."""
    row_any = reduce(lambda a, b: a | b, [F.col(f) for f in flags])
    row_all = reduce(lambda a, b: a & b, [F.col(f) for f in flags])
    return df.agg(*[F.bool_or(f).alias(f"{f}_any") for f in flags],
                  *[F.bool_and(f).alias(f"{f}_all") for f in flags],
                  F.count_if(row_any).alias("rows_any"), F.count_if(row_all).alias("rows_all"))


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width bin counts between the minimum and maximum; every bin is present and
    the maximum falls into the last bin."""
    v = F.col(column).cast("double")
    bounds = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    bucket = F.least(F.coalesce(F.width_bucket(v, lo, hi, F.lit(bins)), F.lit(1)), F.lit(bins))
    bucket = F.when(lo == hi, F.lit(1)).otherwise(bucket)
    counts = df.where(v.isNotNull()).groupBy(bucket.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    width = (hi - lo) / F.lit(bins)
    return (df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .join(counts, "bin", "left")
            .select("bin", (lo + (F.col("bin") - 1) * width).alias("lower"), (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def resample(df: DataFrame, ts: str, unit: str, measures: list[Column]) -> DataFrame:
    """Calendar-bucket aggregate: ``unit`` is 'year', 'month', 'week', 'day', 'hour'."""
    return df.groupBy(F.date_trunc(unit, ts).alias("period")).agg(*measures)


def group_agg(df: DataFrame, keys: list[Column | str], measures: dict[str, Column]) -> DataFrame:
    """Named measures by columns or expressions."""
    return df.groupBy(*keys).agg(*[m.alias(name) for name, m in measures.items()])


def having(df: DataFrame, keys: list[str], measures: dict[str, Column], cond: Column) -> DataFrame:
    """Grouped measures filtered on an aggregate condition."""
    return group_agg(df, keys, measures).where(cond)


def mean_of(column: str) -> Column:
    """Exact mean of a decimal or integer column as a double."""
    return exact_mean(column)
