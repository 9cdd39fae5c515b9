"""Leaf through a table in a fixed order, any page at the cost of one or two files.

The rows are numbered and stored once, in files that each hold consecutive positions. A small
index, one row a file, says which. Opening a page looks its positions up in the index and
reads only the files that hold them, the last page as quickly as the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import with_position
from quarry.sources import storage

ROWS_IN_FILE = 1_000_000


def store_pages(df: DataFrame, order: list[Column], path: str, rows_in_file: int = ROWS_IN_FILE) -> None:
    """Store ``df`` with its ``position`` (from 1) in the total order ``order`` below ``path``,
    with the index beside it. ``order`` must break all ties."""
    spark = df.sparkSession
    numbered = with_position(df, order)
    (numbered.repartitionByRange("position").sortWithinPartitions("position")
     .write.option("maxRecordsPerFile", rows_in_file).mode("errorifexists").parquet(f"{path}/rows"))
    # Only the column of positions is read back.
    files = spark.read.schema(numbered.schema).parquet(f"{path}/rows").groupBy(F.col("_metadata.file_name").alias("file"))
    files.agg(F.min("position").alias("first"), F.max("position").alias("last")).write.mode("errorifexists").parquet(f"{path}/index")


def stored(spark: SparkSession, path: str) -> bool:
    """Whether ``store_pages`` has completed below ``path``; the index is written last."""
    return storage.exists(spark, f"{path}/index/_SUCCESS")


def read_page(spark: SparkSession, path: str, size: int, page: int | None = None) -> DataFrame:
    """Rows of page ``page``, counted from 1, of ``size`` rows each; the last page by default.
    A page that doesn't exist has no rows."""
    index = spark.read.parquet(f"{path}/index")
    if page is None:
        page = -(-(index.agg(F.max("last")).first()[0] or 0) // size)
    first, last = (page - 1) * size + 1, page * size
    # As many files as a page can lie in: one or two, unless pages are larger than files.
    files = [f"{path}/rows/{r.file}" for r in index.where((F.col("first") <= last) & (F.col("last") >= first)).collect()]
    if page < 1 or not files:
        return spark.read.parquet(f"{path}/rows").where(F.lit(False))
    return spark.read.parquet(*files).where(F.col("position").between(first, last))
