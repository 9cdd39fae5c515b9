"""Readers and writers for text, CSV, JSON Lines, Parquet and ORC files.

Readers take declared schemas (no inference pass over the data) and expose the source
file of every row through Spark's hidden ``_metadata`` column where it matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.inference import infer_types
from quarry.operators.relational import multiset_difference_counts
from quarry.sources import storage


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True,
             encoding: str = "UTF-8", date_format: str | None = None, timestamp_format: str | None = None,
             sep: str = ",") -> DataFrame:
    """Typed CSV scan. Latin-1 files use ``encoding='ISO-8859-1'``."""
    reader = (spark.read.schema(schema).option("header", str(header).lower()).option("encoding", encoding)
              .option("sep", sep).option("mode", "PERMISSIVE"))
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format).option("timestampNTZFormat", timestamp_format)
    return reader.csv(path)


def read_csv_quoted(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """CSV whose quoted fields hold separators, doubled quotes and line breaks."""
    return (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
            .option("quote", '"').option("escape", '"').csv(path))


def infer_csv_schema(spark: SparkSession, path: str) -> DataFrame:
    """The narrowest type that fits every value of each column of a CSV file with a header,
    with what ruled out a narrower one (see :mod:`quarry.operators.inference`)."""
    return infer_types(spark.read.option("header", "true").option("escape", '"').csv(path), path.rstrip("/").rsplit("/", 1)[-1])


def read_text_parts(spark: SparkSession, path: str, skip_header: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Many part files read as one input: (lines with their file name, lines per file).
    Lines equal to ``skip_header`` (a header repeated in every part) are dropped."""
    lines = spark.read.text(path).select(F.col("value").alias("line"),
                                         F.col("_metadata.file_name").alias("file_name"))
    if skip_header is not None:
        lines = lines.where(F.col("line") != skip_header)
    return lines, lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Typed JSON Lines; a missing key reads as null."""
    return spark.read.schema(schema).json(path)


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Columnar scan; selecting columns here prunes the others from the file read."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_csv(df: DataFrame, path: str, order_by: list[Column] | None = None, mode: str = "errorifexists") -> None:
    """CSV with a header and fixed column order; ``order_by`` sorts rows globally (a
    range-partitioned sort, so part files follow each other in order)."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode(mode).option("header", "true").option("escape", '"').csv(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One UTF-8 JSON object per line, nulls written out explicitly."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_parquet(df: DataFrame, path: str, codec: str = "snappy", block_size: int | None = None,
                  dictionary: bool = True, mode: str = "errorifexists") -> None:
    """Parquet with a compression codec ('snappy', 'zstd', ...), optional row-group size
    and dictionary encoding switch."""
    writer = df.write.mode(mode).option("compression", codec).option("parquet.enable.dictionary",
                                                                      str(dictionary).lower())
    if block_size:
        writer = writer.option("parquet.block.size", str(block_size))
    writer.parquet(path)


def write_orc(df: DataFrame, path: str, mode: str = "errorifexists", bloom_filter: list[str] | None = None) -> None:
    """Write ORC files. Lookups by a ``bloom_filter`` column skip stripes without the value."""
    df.write.mode(mode).option("orc.bloom.filter.columns", ",".join(bloom_filter or [])).orc(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    """Read ORC files."""
    return spark.read.orc(path)


def convert_format(spark: SparkSession, src: DataFrame, dst: str, fmt: str = "parquet") -> DataFrame:
    """Write ``src`` in ``fmt``, read it back and report the round trip and bytes."""
    src.write.mode("errorifexists").format(fmt).save(dst)
    back = spark.read.format(fmt).schema(src.schema).load(dst)
    report = multiset_difference_counts(src, back)
    return report.withColumn("bytes", F.lit(storage.content_bytes(spark, dst)).cast("long"))


def split_files(df: DataFrame, path: str, n: int, order: list[str] | None = None) -> None:
    """Rewrite as ``n`` balanced part files; with ``order`` each part holds a contiguous
    key range (so concatenating the parts in name order keeps the order)."""
    out = df.repartitionByRange(n, *order).sortWithinPartitions(*order) if order else df.repartition(n)
    out.write.mode("errorifexists").parquet(path)


def pandas_interop(spark: SparkSession, pdf, view: str, sql: str):
    """Query a small pandas frame with Spark SQL and return a small result to pandas
    (Arrow transfer both ways). For inputs and results that fit in driver memory."""
    spark.createDataFrame(pdf).createOrReplaceTempView(view)
    return spark.sql(sql).toPandas()
