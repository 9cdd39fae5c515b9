"""Data-quality checks that report problems as tables instead of failing on them.

Each check is one aggregation per input (a single scan), and multi-table checks union
the per-table results. Nothing here collects data to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import percent
from quarry.operators.ordering import with_position
from quarry.operators.relational import join_null_safe


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_columns(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Per column: Spark type name, rows, nulls, null percent and exact distinct count.

    Rows and nulls come from one plain aggregate. Only distinct values need the columns as
    (column, value-as-text) rows; the text form is exact for every simple type. Each task
    drops its repeats before they are shuffled.
    """
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"), F.count(F.col(f"`{c}`")).alias("known"))
        for i, (c, kind) in enumerate(df.dtypes)]).alias("columns")).select("rows", F.inline("columns"))
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.col(f"`{c}`").cast("string").alias("v")) for i, c in enumerate(df.columns)])).alias("p")).select("p.*")
    distinct = values.where("v IS NOT NULL").distinct().groupBy("ordinal").agg(F.count(F.lit(1)).alias("distinct_count"))
    nulls = F.col("rows") - F.col("known")
    out = counts.join(distinct, "ordinal", "left").select(
        "ordinal", "column_name", "data_type", "rows", nulls.alias("null_count"),
        F.coalesce(percent(nulls, F.col("rows")), F.lit(0.0)).alias("null_percent"),
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"))
    if table_name is not None:
        out = out.withColumn("table_name", F.lit(table_name))
    return out


def count_orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                  allow_null: bool = False) -> DataFrame:
    """Child rows whose key has no exactly equal parent key (a null key counts unless
    ``allow_null``). Returns one row with ``problem_rows``."""
    parents = parent.select(F.col(parent_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    keyed = child.select(F.col(child_key).alias("__k"))
    missing = keyed.join(parents, "__k", "left_anti")
    if allow_null:
        missing = missing.where(F.col("__k").isNotNull())
    return missing.agg(F.count(F.lit(1)).alias("problem_rows"))


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with a null key column, and rows minus distinct complete keys."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    distinct_keys = df.where(~any_null).select(*keys).distinct().select(F.count(F.lit(1))).scalar()
    return (df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("key_null"))
            .select("key_null", (F.col("rows") - distinct_keys).alias("key_duplicate")))


def rule_counts(df: DataFrame, rules: dict[str, Column], prefix_cols: dict[str, str] | None = None,
                value_name: str = "violations") -> DataFrame:
    """One row per named boolean rule with the number of rows where it holds (null counts
    as not holding). All rules are counted in the same single scan."""
    counts = df.agg(*[F.count_if(F.coalesce(expr, F.lit(False))).alias(name)
                      for name, expr in rules.items()])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"`{name}`").cast("long").alias(value_name))
        for name in rules])).alias("r")).select("r.*")
    for col_name, value in (prefix_cols or {}).items():
        stacked = stacked.withColumn(col_name, F.lit(value))
    return stacked


def full_match(value: Column, pattern: str) -> Column:
    """True when the whole value matches ``pattern``; null values give false."""
    return F.coalesce(value.rlike(f"^(?:{pattern})$"), F.lit(False))


def format_counts(df: DataFrame, rule: str, column: str, pattern: str) -> DataFrame:
    """Valid and invalid counts of one column against a whole-value pattern."""
    ok = full_match(F.col(column), pattern)
    return df.agg(F.count_if(ok).alias("valid"), F.count_if(~ok).alias("invalid")).select(
        F.lit(rule).alias("rule"), "valid", "invalid")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies (nulls equal)."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def exact_percentiles(df: DataFrame, value: Column, percentiles) -> DataFrame:
    """One row with the array ``p`` of exact percentiles, interpolated between neighbouring
    rows. Rows are counted per value and the distinct values put in order over all tasks;
    a percentile is then the first value whose running count passes its position."""
    counts = df.select(value.cast("double").alias("v")).where("v IS NOT NULL").groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    ordered = with_position(counts, [F.col("v").asc()], running={"upto": F.col("n")})
    rows = ordered.select(F.sum("n")).scalar()

    def at(p: float) -> Column:
        place = F.lit(float(p)) * (rows - 1)
        low, high = F.floor(place), F.ceil(place)
        below, above = F.min(F.when(F.col("upto") > low, F.col("v"))), F.min(F.when(F.col("upto") > high, F.col("v")))
        return F.when(low == high, below).otherwise((high - place) * below + (place - low) * above)

    return ordered.agg(F.array(*[at(p) for p in percentiles]).alias("p"))


def describe_numeric(df: DataFrame, columns: list[str],
                     percentiles=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)) -> DataFrame:
    """count, mean, sample std, min, exact interpolated percentiles and max per column."""
    frames = []
    for c in columns:
        v = F.col(c).cast("double")
        stats = df.agg(F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                       F.min(v).alias("min"), F.max(v).alias("max")).withColumn(
                           "p", exact_percentiles(df, v, percentiles).select("p").scalar())
        names = [f"p{int(round(p * 100)):02d}" for p in percentiles]
        frames.append(stats.select(F.lit(c).alias("column_name"), "count", "mean", "std", "min",
                                   *[F.col("p")[i].alias(n) for i, n in enumerate(names)], "max"))
    return _union_all(frames)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union of frames by column name."""
    return _union_all(frames)


def missing_by_group(df: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """Per group: rows, and per column the share of null or blank values; plus how many
    rows miss all or only some of ``columns``."""
    def missing(c: str) -> Column:
        v = F.col(c)
        return v.isNull() | (v.cast("string").rlike(r"^\s*$"))
    n_missing = reduce(lambda a, b: a + b, [missing(c).cast("int") for c in columns])
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[percent(F.count_if(missing(c)), F.count(F.lit(1))).alias(f"{c}_missing_percent") for c in columns],
        F.count_if(n_missing == len(columns)).alias("all_missing"),
        F.count_if((n_missing > 0) & (n_missing < len(columns))).alias("some_missing"))


def mark_duplicates(df: DataFrame, subset: list[str], keep: str = "first", order: list[Column] | None = None
                    ) -> DataFrame:
    """Adds ``is_duplicate``: every copy but the first ('first') or the last ('last') in
    ``order`` (rows have no inherent order, so one must be given), or every copy of a
    repeated key ('none'). Of rows that are equal throughout, one counts as the first.
    Each key's survivor is aggregated, so no key's rows are gathered in one task."""
    if keep == "none":
        counts = df.groupBy(*subset).agg(F.count(F.lit(1)).alias("__copies"))
        return join_null_safe(df, counts, subset, "left").withColumn("is_duplicate", F.col("__copies") > 1).drop("__copies")
    if not order:
        raise ValueError("keep='first' or 'last' needs an order")
    chooser = F.min_by if keep == "first" else F.max_by
    packed = F.struct(*[F.col(c) for c in df.columns])
    # The row itself breaks ties, so both uses below see the same survivors.
    survivors = df.groupBy(*[F.col(c).alias(f"__key_{c}") for c in subset]).agg(
        chooser(packed, F.struct(*order, packed)).alias("__row")).select("__row.*")
    return survivors.withColumn("is_duplicate", F.lit(False)).unionByName(
        df.exceptAll(survivors).withColumn("is_duplicate", F.lit(True)))


def iqr_outliers(df: DataFrame, column: str, lower: bool = False) -> DataFrame:
    """Rows above Q3 + 1.5 * IQR (and, with ``lower``, below Q1 - 1.5 * IQR), quartiles
    taken over the positive values; the fences are one scalar subquery."""
    q = exact_percentiles(df.where(F.col(column) > 0), F.col(column), [0.25, 0.75])
    q1, q3 = q.select(F.col("p")[0]).scalar(), q.select(F.col("p")[1]).scalar()
    upper_fence = q3 + F.lit(1.5) * (q3 - q1)
    cond = F.col(column) > upper_fence
    if lower:
        cond = cond | (F.col(column) < q1 - F.lit(1.5) * (q3 - q1))
    return df.where(cond).withColumn("upper_fence", upper_fence)


def check_dependency(df: DataFrame, lhs: list[str], rhs: str) -> DataFrame:
    """Keys of ``lhs`` that map to more than one ``rhs`` value (a broken dependency)."""
    return (df.select(*lhs, rhs).distinct().groupBy(*lhs)
            .agg(F.count(F.lit(1)).alias("values"), F.sort_array(F.collect_list(rhs)).alias(f"{rhs}_values"))
            .where(F.col("values") > 1))


def check_lossless(df: DataFrame, projections: list[list[str]]) -> DataFrame:
    """Whether splitting ``df`` into the given column sets and joining them back returns
    exactly its distinct rows: one row with spurious and lost row counts."""
    parts = [df.select(*cols).distinct() for cols in projections]
    rejoined = parts[0]
    for part in parts[1:]:
        shared = [c for c in part.columns if c in rejoined.columns]
        rejoined = rejoined.join(part, shared)
    original = df.distinct()
    rejoined = rejoined.select(*original.columns)
    spurious = rejoined.subtract(original).select(F.count(F.lit(1))).scalar()
    lost = original.subtract(rejoined).select(F.count(F.lit(1))).scalar()
    return df.sparkSession.range(1).select(spurious.alias("spurious_rows"), lost.alias("lost_rows"),
                                           ((spurious == 0) & (lost == 0)).alias("lossless"))


def check_formats(df: DataFrame, patterns: dict[str, tuple[str, str]]) -> DataFrame:
    """Valid and invalid counts per rule: rule -> (column, whole-value pattern)."""
    return union_all([format_counts(df, rule, column, pattern) for rule, (column, pattern) in patterns.items()])


def quarantine_rows(df: DataFrame, rules: list[tuple[str, Column]], position: str
                    ) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with their position and the first failing rule).
    A rule is a (reason, condition that must hold) pair; nulls fail."""
    reason = None
    for name, ok in rules:
        bad = ~F.coalesce(ok, F.lit(False))
        reason = F.when(bad, F.lit(name)) if reason is None else reason.when(bad, F.lit(name))
    checked = df.withColumn("reject_reason", reason)
    accepted = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = checked.where(F.col("reject_reason").isNotNull()).select(position, "reject_reason", *[
        c for c in df.columns if c != position])
    return accepted, rejected


def quarantine_json(lines: DataFrame, column: str, schema) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, malformed lines with their raw text): a line is malformed when it
    is not valid JSON."""
    parsed = lines.withColumn("__ok", F.expr(f"try_parse_json({column})").isNotNull())
    good = parsed.where("__ok").select("*", F.from_json(F.col(column), schema).alias("__doc")).select(
        *[c for c in lines.columns if c != column], "__doc.*")
    bad = parsed.where(~F.col("__ok")).drop("__ok")
    return good, bad


def check_constraints(df: DataFrame, expected_columns: list[str], not_null: list[str],
                      checks: dict[str, Column], unique: list[list[str]]) -> DataFrame:
    """Violations as rows (constraint, violations): missing expected columns, nulls in
    NOT NULL columns, failed CHECK conditions and repeated UNIQUE / key values."""
    spark = df.sparkSession
    missing = [c for c in expected_columns if c not in df.columns]
    frames = [spark.createDataFrame([(f"column {c} missing", 1) for c in missing] or [("columns", 0)],
                                    "constraint string, violations bigint")]
    rules = {f"not null {c}": F.col(c).isNull() for c in not_null if c in df.columns}
    rules.update({f"check {name}": ~F.coalesce(cond, F.lit(True)) for name, cond in checks.items()})
    if rules:
        frames.append(rule_counts(df, rules).select(F.col("rule").alias("constraint"), "violations"))
    for keys in unique:
        dup = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")))
        frames.append(dup.select(F.lit(f"unique {', '.join(keys)}").alias("constraint"), "violations"))
    return union_all(frames)


def compare_tables(a: DataFrame, b: DataFrame) -> DataFrame:
    """Whether two results hold the same rows as multisets (nulls equal)."""
    from quarry.operators.relational import multiset_difference_counts
    return multiset_difference_counts(a, b).withColumn(
        "identical", (F.col("only_in_a") == 0) & (F.col("only_in_b") == 0))
