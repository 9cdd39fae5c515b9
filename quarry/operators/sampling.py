"""Repeatable random samples of the same size for every group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, groups: list[str], n: int, key: list[str], seed: int = 42, name: str = "draw") -> DataFrame:
    """``n`` rows of every group, or all it has, each with the same chance.

    Every row draws a number from its ``key`` and the seed, returned as ``name``; the smallest
    win. So neither order nor partitioning of the input matters, a larger ``n`` only adds rows,
    and the sample of several samples' union is the sample of all their rows: one kept for
    every day gives the one of the year. Before the shuffle each task drops all but its own
    ``n`` best rows a group, which bounds what any group sends, however large it is.

    Rows that agree in groups and key are one; of different ones the smallest stays. Null
    groups are a group like others."""
    columns = [F.col(f"`{c}`") for c in df.columns if c != name]
    drawn = df.select(*columns).withColumn(name, F.xxhash64(F.lit(seed), *key))
    best = Window.partitionBy(*groups).orderBy(name, *key)
    # Rows that agree share a place, so repeats don't push others out.
    winners = drawn.withColumn("__place", F.dense_rank().over(best)).where(F.col("__place") <= n)
    return winners.groupBy(*{*groups, *key}).agg(F.min(F.struct(*columns, name)).alias("__row")).select("__row.*")
