"""Set operations over whole rows, matched by position, with nulls equal.

Spark's own ``union``/``intersect``/``subtract``/``exceptAll`` already compare rows as
sets or multisets; these helpers add the multi-input forms and the set relations
(subset, superset, disjoint) computed with one tagged aggregation instead of several
passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _aligned(first: DataFrame, other: DataFrame) -> DataFrame:
    """``other`` with the first input's column names (matching is by position)."""
    return other.toDF(*first.columns)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack inputs by position; names come from the first input."""
    first = dfs[0]
    return reduce(lambda a, b: a.union(_aligned(first, b)), dfs[1:], first)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Stack inputs by position and keep distinct rows."""
    return union_all(*dfs).distinct()


def intersect(*dfs: DataFrame) -> DataFrame:
    """Distinct rows present in every input."""
    first = dfs[0]
    return reduce(lambda a, b: a.intersect(_aligned(first, b)), dfs[1:], first)


def intersect_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """min(m, n) copies of a row seen m times in ``a`` and n times in ``b``."""
    return a.intersectAll(_aligned(a, b))


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that are not in ``b``."""
    return a.subtract(_aligned(a, b))


def except_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """max(m - n, 0) copies."""
    return a.exceptAll(_aligned(a, b))


def symmetric_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows that are in exactly one input."""
    return membership(a, b).where(F.col("in_a") != F.col("in_b")).select(*a.columns)


def membership(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of both inputs with whether each input holds them (one shuffle)."""
    tagged = a.withColumn("__src", F.lit(1)).unionByName(_aligned(a, b).withColumn("__src", F.lit(2)))
    return tagged.groupBy(*a.columns).agg(F.bool_or(F.col("__src") == 1).alias("in_a"),
                                          F.bool_or(F.col("__src") == 2).alias("in_b"))


def set_relation(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: is_subset, is_proper_subset, is_superset, is_proper_superset, is_disjoint,
    are_equal, comparing the distinct rows of the two inputs."""
    m = membership(a, b)
    counts = m.agg(F.count_if(F.col("in_a") & ~F.col("in_b")).alias("only_a"),
                   F.count_if(F.col("in_b") & ~F.col("in_a")).alias("only_b"),
                   F.count_if(F.col("in_a") & F.col("in_b")).alias("both"))
    return counts.select(
        (F.col("only_a") == 0).alias("is_subset"),
        ((F.col("only_a") == 0) & (F.col("only_b") > 0)).alias("is_proper_subset"),
        (F.col("only_b") == 0).alias("is_superset"),
        ((F.col("only_b") == 0) & (F.col("only_a") > 0)).alias("is_proper_superset"),
        (F.col("both") == 0).alias("is_disjoint"),
        ((F.col("only_a") == 0) & (F.col("only_b") == 0)).alias("are_equal"))


def compare_inventory(catalog: DataFrame, a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Label every key seen in the catalog or either list: 'both', 'only_a', 'only_b',
    'missing' (in the catalog but in neither list) or 'unknown' (in a list but not in the
    catalog)."""
    tagged = (catalog.select(F.col(key).alias("key"), F.lit("c").alias("src"))
              .unionByName(a.select(F.col(key).alias("key"), F.lit("a").alias("src")))
              .unionByName(b.select(F.col(key).alias("key"), F.lit("b").alias("src"))))
    flags = tagged.groupBy("key").agg(*[F.bool_or(F.col("src") == s).alias(f"in_{s}") for s in "cab"])
    label = (F.when(~F.col("in_c"), "unknown").when(F.col("in_a") & F.col("in_b"), "both")
             .when(F.col("in_a"), "only_a").when(F.col("in_b"), "only_b").otherwise("missing"))
    return flags.select(F.col("key").alias(key), label.alias("status"))
