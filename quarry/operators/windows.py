"""Window operators: ranks, bands, relative ranks, neighbours, running and moving
measures, group measures beside rows, shares, group filters and calendar filling.

These use ``Window.partitionBy`` and suit groups of bounded size (an entity's months, an
order's lines). For rankings over an unbounded group use
:func:`quarry.operators.relational.group_ranks` or
:func:`quarry.operators.ordering.with_position`, which spread one group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(by: list[str], order: list[Column]):
    return Window.partitionBy(*by).orderBy(*order)


def rank_rows(df: DataFrame, by: list[str], order: list[Column], tiebreak: list[Column] | None = None) -> DataFrame:
    """ROW_NUMBER (ties broken by ``tiebreak``), RANK and DENSE_RANK; the tie-breaker
    applies to the row number only."""
    w = _window(by, order)
    return df.select("*", F.row_number().over(_window(by, [*order, *(tiebreak or [])])).alias("row_number"),
                     F.rank().over(w).alias("rank"), F.dense_rank().over(w).alias("dense_rank"))


def ntile_bands(df: DataFrame, order: list[Column], n: int, by: list[str] | None = None) -> DataFrame:
    """Equal-count bands 1..n in ``order`` (within ``by`` groups)."""
    return df.withColumn("band", F.ntile(n).over(_window(by or [], order)))


def percent_rank(df: DataFrame, by: list[str], order: list[Column], top_fraction: float | None = None) -> DataFrame:
    """Relative rank (rank - 1) / (rows - 1), optionally keeping the top fraction."""
    out = df.withColumn("percent_rank", F.percent_rank().over(_window(by, order)))
    return out if top_fraction is None else out.where(F.col("percent_rank") <= top_fraction)


def cume_dist(df: DataFrame, by: list[str], order: list[Column]) -> DataFrame:
    """Share of rows up to and including the current value."""
    return df.withColumn("cume_dist", F.cume_dist().over(_window(by, order)))


def cumulative_threshold(df: DataFrame, column: str, p: float) -> DataFrame:
    """Distinct values in ascending order with their cumulative share of rows, up to and
    including the first value whose cumulative share reaches ``p``. Rows are first
    counted per value, so the ordered window runs over distinct values only."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, 0)
    total = counts.select(F.sum("n")).scalar()
    shares = counts.select(column, "n", (F.sum("n").over(w) / total).alias("cumulative_share"))
    return shares.where(F.col("cumulative_share") - F.col("n") / total < p)


def lag_change(df: DataFrame, by: list[str], order: list[Column], column: str) -> DataFrame:
    """Previous value, absolute change and percent change."""
    prev = F.lag(column).over(_window(by, order))
    return df.select("*", prev.alias(f"previous_{column}"), (F.col(column) - prev).alias(f"{column}_change"),
                     F.try_divide((F.col(column) - prev) * 100.0, prev).alias(f"{column}_change_percent"))


def lead_gap(df: DataFrame, by: list[str], order: list[Column], ts: str) -> DataFrame:
    """Next timestamp and whole days until it."""
    nxt = F.lead(ts).over(_window(by, order))
    return df.select("*", nxt.alias(f"next_{ts}"), F.datediff(F.to_date(nxt), F.to_date(ts)).alias("days_until_next"))


def first_last(df: DataFrame, by: list[str], order: list[Column], column: str) -> DataFrame:
    """First and last value of the whole group beside every row."""
    w = _window(by, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.select("*", F.first(column).over(w).alias(f"first_{column}"),
                     F.last(column).over(w).alias(f"last_{column}"))


def running_total(df: DataFrame, by: list[str], order: list[Column], column: str) -> DataFrame:
    """Cumulative sum in ``order``."""
    w = _window(by, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(f"running_{column}", F.sum(column).over(w))


def moving_average(df: DataFrame, by: list[str], order: list[Column], column: str,
                   before: int = 2, after: int = 0) -> DataFrame:
    """Mean over the rows from ``before`` preceding to ``after`` following; frames are
    shorter at the edges (ROWS frames count rows, not calendar periods)."""
    w = _window(by, order).rowsBetween(-before, after)
    return df.withColumn(f"moving_average_{column}", F.avg(column).over(w))


def partition_agg(df: DataFrame, by: list[str], measures: dict[str, Column]) -> DataFrame:
    """Group measures beside every row, computed by aggregating and joining back, so a
    large group is aggregated in parallel rather than held in one window."""
    grouped = df.groupBy(*by).agg(*[m.alias(name) for name, m in measures.items()])
    return df.join(grouped, by, "left")


def share_of_total(df: DataFrame, by: list[str], column: str) -> DataFrame:
    """Percent of the row's group and of the grand total (a scalar subquery)."""
    total = df.select(F.sum(column)).scalar()
    with_group = partition_agg(df, by, {"__group_total": F.sum(column)})
    return with_group.select(
        *df.columns, F.try_divide(F.col(column) * 100.0, F.col("__group_total")).alias("percent_of_group"),
        F.try_divide(F.col(column) * 100.0, total).alias("percent_of_total"))


def above_group_mean(df: DataFrame, by: list[str], column: str, factor: float = 1.0) -> DataFrame:
    """Rows whose value exceeds ``factor`` times their group's mean."""
    return (partition_agg(df, by, {"__mean": F.avg(column)})
            .where(F.col(column) > F.col("__mean") * factor).drop("__mean"))


def filter_groups(df: DataFrame, by: list[str], cond: Column) -> DataFrame:
    """Every row of the groups whose aggregate condition holds (a semi join)."""
    passing = df.groupBy(*by).agg(cond.alias("__ok")).where("__ok").select(*by)
    return df.join(passing, by, "left_semi")


def fill_calendar(df: DataFrame, by: list[str], month: str, measures: list[str]) -> DataFrame:
    """Add the missing months (as 'yyyy-MM') between each group's first and last month,
    with 0 measures, so later ROWS frames see true calendar neighbours."""
    span = df.groupBy(*by).agg(F.min(month).alias("__lo"), F.max(month).alias("__hi"))
    calendar = span.select(*by, F.explode(F.sequence(
        F.to_date(F.concat("__lo", F.lit("-01"))), F.to_date(F.concat("__hi", F.lit("-01"))),
        F.expr("INTERVAL 1 MONTH"))).alias("__m")).select(*by, F.date_format("__m", "yyyy-MM").alias(month))
    filled = calendar.join(df, [*by, month], "left")
    for m in measures:
        filled = filled.withColumn(m, F.coalesce(F.col(m), F.lit(0)))
    return filled


def top_k_per_group(df: DataFrame, by: list[str], order: list[Column], k: int) -> DataFrame:
    """At most ``k`` rows per group (``order`` must break ties). The literal row-number
    limit lets Spark keep only the top k per group inside each partition before the
    shuffle, so a large group never reaches one task whole."""
    w = _window(by, order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k).drop("__rn")


def top_k_with_ties(df: DataFrame, order: list[Column], k: int, by: list[str] | None = None) -> DataFrame:
    """All rows whose value is among the first ``k`` distinct values (dense rank <= k)."""
    w = _window(by or [], order)
    return df.withColumn("dense_rank", F.dense_rank().over(w)).where(F.col("dense_rank") <= k)
