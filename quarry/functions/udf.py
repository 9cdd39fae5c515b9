"""User-defined functions: SQL functions first, vectorised pandas functions when a
caller's logic cannot be written with built-in expressions.

SQL functions are inlined by the optimizer and run in generated code. Pandas functions
exchange Arrow batches with the JVM (whole column chunks, not single rows), and grouped
pandas functions receive one group at a time, so they suit groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Register a session SQL function, for example with name ``tank_litres``, params
    ``side_cm INT``, returns ``DOUBLE`` and body ``power(side_cm, 3) / 1000``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def table_function(spark: SparkSession, name: str, params: str, returns: str, query: str) -> None:
    """Register a parameterised SQL table function (a stored query returning rows)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS TABLE ({returns}) RETURN {query}")


def apply_rows(df: DataFrame, column: str, fn: Callable[[pd.Series], pd.Series], return_type: str,
               output: str | None = None) -> DataFrame:
    """Apply a vectorised pandas function to a column, batch by batch."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(output or column, udf(F.col(column)))


def apply_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: str) -> DataFrame:
    """Apply a pandas function to each group, returning rows of ``schema``."""
    return df.groupBy(*keys).applyInPandas(fn, schema=schema)


def aggregate_groups(df: DataFrame, keys: list[str], column: str, fn: Callable[[pd.Series], object],
                     return_type: str, output: str) -> DataFrame:
    """A caller's aggregate over each group's values (a grouped-aggregate pandas UDF)."""
    def aggregate(values: pd.Series) -> object:
        return fn(values)

    udf = F.pandas_udf(aggregate, return_type)
    return df.groupBy(*keys).agg(udf(F.col(column)).alias(output))
