"""Join patterns: checked cardinality, aggregate-before-join, label alignment, as-of
lookups, scalar comparisons, CTE chains and recursive series.

There is deliberately no cross-product helper: every join here has an equality key, so
Spark can hash-partition both sides; the one range condition (as-of) is applied on top of
a key equality, and unkeyed range lookups go through :mod:`quarry.operators.ranges`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def validated_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "left",
                   cardinality: str = "many_to_one") -> DataFrame:
    """Join that fails (when executed) unless the right side is unique on the key
    ('many_to_one') or both sides are ('one_to_one')."""
    def dup_count(df: DataFrame) -> Column:
        return (df.groupBy(*on).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                .select(F.count(F.lit(1))).scalar())
    bad = dup_count(right)
    if cardinality == "one_to_one":
        bad = bad + dup_count(left)
    guard = F.when(bad > 0, F.raise_error(F.lit(f"join keys {on} are not {cardinality}")))
    return left.join(right, on, how).where(F.coalesce(guard.cast("boolean"), F.lit(True)))


def join_at_grain(parent: DataFrame, key: str, children: dict[str, tuple[DataFrame, list[Column]]]) -> DataFrame:
    """Aggregate each child to the parent's key first, then left-join: no fan-out, and
    childless parents keep null measures (coalesce where 0 is meant)."""
    out = parent
    for _, (child, measures) in children.items():
        out = out.join(child.groupBy(key).agg(*measures), key, "left")
    return out


def align_add(left: DataFrame, right: DataFrame, key: str, column: str, fill: float | None = None) -> DataFrame:
    """Add two labelled series by key (full outer); a label missing on one side gives
    null, or is treated as ``fill`` when given."""
    l, r = left.select(key, F.col(column).alias("__l")), right.select(key, F.col(column).alias("__r"))
    joined = l.join(r, key, "full")
    if fill is None:
        total = F.col("__l") + F.col("__r")
    else:
        total = F.coalesce("__l", F.lit(fill)) + F.coalesce("__r", F.lit(fill))
    return joined.select(key, total.alias(column))


def as_of_join(facts: DataFrame, history: DataFrame, key: str, ts: str, valid_from: str = "valid_from",
               valid_to: str = "valid_to", how: str = "left") -> DataFrame:
    """Attach the history row valid at each fact's time: key equality plus
    valid_from <= ts < valid_to (open-ended when valid_to is null)."""
    h = history.withColumnRenamed(key, "__key")
    cond = ((F.col(key) == F.col("__key")) & (F.col(valid_from) <= F.col(ts))
            & (F.col(valid_to).isNull() | (F.col(ts) < F.col(valid_to))))
    return facts.join(h, cond, how).drop("__key")


def scalar_subquery(df: DataFrame, column: str, factor: float = 1.0) -> DataFrame:
    """Rows whose value exceeds ``factor`` times the global mean (computed once)."""
    mean = df.select(F.avg(column)).scalar()
    return df.where(F.col(column) > mean * factor)


def cte_pipeline(spark: SparkSession, steps: dict[str, str], final: str) -> DataFrame:
    """Run named SQL steps as a chain of CTEs: each step may read the earlier ones."""
    with_clause = ",\n".join(f"{name} AS ({sql})" for name, sql in steps.items())
    return spark.sql(f"WITH {with_clause}\n{final}")


def recursive_series(spark: SparkSession, start: int, stop: int, step: int = 1) -> DataFrame:
    """The series start, start+step, ... up to stop. A plain series needs no recursion:
    ``spark.range`` generates it in parallel."""
    return spark.range(start, stop + 1, step).withColumnRenamed("id", "n")


def recursive_cte(spark: SparkSession, anchor: str, step: str, name: str = "r") -> DataFrame:
    """A recursive CTE (``WITH RECURSIVE``) for genuinely recursive definitions."""
    return spark.sql(f"WITH RECURSIVE {name} AS ({anchor} UNION ALL {step}) SELECT * FROM {name}")
