"""Find the types that raw text columns can have without losing anything.

One pass over all rows counts blanks and keeps, for every type of the ladder int, bigint,
decimal, timestamp, one value that doesn't fit it. The first type without such a value is the
column's. Counts and examples of parts of a table merge into those of the whole, so the result
doesn't depend on how the rows are split, and no value is left to a sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A leading zero that a number doesn't need marks a code, such as a ZIP code.
NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MAX_DIGITS = 38
REPORT = "table_name string, column_name string, blank long, inferred_type string, counterexample string, sql_type string"


def fits(text: Column) -> dict[str, Column]:
    """For each type, whether a value that isn't blank can have it."""
    number = text.rlike(NUMBER)
    whole = number & ~F.contains(text, F.lit("."))
    digits = F.char_length(F.translate(text, "-.", ""))
    return {"int": whole & text.try_cast("int").isNotNull(),
            "bigint": whole & text.try_cast("bigint").isNotNull(),
            "decimal": number & (digits <= MAX_DIGITS),
            "timestamp": text.rlike(TIMESTAMP) & text.try_cast("timestamp_ntz").isNotNull()}


def infer_types(raw: DataFrame, table_name: str) -> DataFrame:
    """One row per column of a table of text columns: ``table_name``, ``column_name``,
    ``blank`` (null or empty values, which rule out no type), ``inferred_type`` (null if all
    are blank), ``counterexample`` (a value that rules out the next narrower type) and
    ``sql_type``, the type to load the column with, decimals with the digits they need."""
    def summary(name: str) -> Column:
        text = F.col(f"`{name}`")
        used = F.coalesce(text != "", F.lit(False))
        point = F.instr(text, ".")
        places = F.when(point > 0, F.char_length(text) - point).otherwise(0)
        misfits = [F.min(F.when(used & ~ok, text)).alias(kind) for kind, ok in fits(text).items()]
        return F.struct(F.lit(name).alias("column_name"), F.count_if(~used).alias("blank"), F.count_if(used).alias("used"), *misfits,
                        F.max(F.when(used, places)).alias("places"),
                        F.max(F.when(used, F.char_length(F.translate(text, "-.", "")) - places)).alias("whole"))

    # A table without columns has nothing to report.
    if not raw.columns:
        return raw.sparkSession.createDataFrame([], REPORT)
    found = raw.agg(F.array(*map(summary, raw.columns)).alias("columns")).select(F.inline("columns"))
    kind = F.when(F.col("used") > 0, F.when(F.col("int").isNull(), "int").when(F.col("bigint").isNull(), "bigint")
                  .when(F.col("decimal").isNull(), "decimal").when(F.col("timestamp").isNull(), "timestamp").otherwise("string"))
    example = (F.when(F.col("inferred_type") == "bigint", F.col("int")).when(F.col("inferred_type") == "decimal", F.col("bigint"))
               .when(F.col("inferred_type") == "string", F.col("decimal")))
    size = F.col("whole") + F.col("places")
    loaded = (F.when((F.col("inferred_type") == "decimal") & (size <= MAX_DIGITS), F.format_string("decimal(%d,%d)", size, "places"))
              .when(F.col("inferred_type") == "timestamp", "timestamp_ntz")
              .when(F.col("inferred_type").isin("int", "bigint"), F.col("inferred_type")).otherwise("string"))
    return found.withColumn("inferred_type", kind).select(
        F.lit(table_name).alias("table_name"), "column_name", "blank", "inferred_type", example.alias("counterexample"), loaded.alias("sql_type"))


def typed_table(raw: DataFrame, report: DataFrame) -> DataFrame:
    """The raw text table with the types that ``infer_types`` found for it; blanks are null."""
    kinds = {r.column_name: r.sql_type for r in report.select("column_name", "sql_type").collect()}
    return raw.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).cast(kinds[c]).alias(c) for c in raw.columns])
