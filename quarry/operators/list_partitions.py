"""Tables in partitions that are lists of values, replaced partition by partition.

Each partition is a folder of its own, and a small state entry names the current folder of
every partition. A delivery is written to new folders; one new state entry then puts all of
them in place at once. Files of partitions that it doesn't touch are never rewritten, and a
reader sees a delivery either whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.layout import list_label
from quarry.sources import storage

NAMED = 20


class UnlistedValues(ValueError):
    """A delivery holds values that no partition lists; ``values`` names the first of them."""

    def __init__(self, column: str, values: list):
        super().__init__(f"no partition lists these values of {column}: {', '.join(map(str, values))}")
        self.values = values


class ListPartitions:
    """A stored table whose partition follows from the value of ``column``.

    ``lists`` names the partitions with their values. A value may stand in one list only."""

    def __init__(self, spark: SparkSession, base_dir: str, schema: StructType, column: str, lists: dict[str, list]):
        self.spark, self.base_dir, self.schema, self.column, self.lists = spark, base_dir.rstrip("/"), schema, column, lists

    def folders(self) -> dict[str, str]:
        """Current folder of every partition that holds rows."""
        state = storage.latest_state(self.spark, f"{self.base_dir}/current")
        return state["folders"] if state else {}

    def replace(self, delivery: DataFrame) -> list[str]:
        """Replace every partition that the delivery touches by its rows; returns their names.
        Raises UnlistedValues, and changes nothing, if a value or null is in no list."""
        value = F.col(self.column)
        listed = [v for values in self.lists.values() for v in values]
        unlisted = delivery.where(~F.coalesce(value.isin(listed), F.lit(False))).select(value).distinct().orderBy(value).limit(NAMED).collect()
        if unlisted:
            raise UnlistedValues(self.column, [r[0] for r in unlisted])
        path = storage.version_path(self.base_dir)
        delivery.select(*self.schema.names, list_label(value, self.lists).alias("__partition")).write.mode("errorifexists").partitionBy("__partition").parquet(path)
        written = {name: f"{path}/__partition={name}" for name in self.lists if storage.exists(self.spark, f"{path}/__partition={name}")}
        state = storage.latest_state(self.spark, f"{self.base_dir}/current") or {"sequence": 0, "folders": {}}
        storage.append_state(self.spark, f"{self.base_dir}/current", {"sequence": state["sequence"] + 1, "folders": state["folders"] | written})
        return sorted(written)

    def read(self, *names: str) -> DataFrame:
        """Rows of the named partitions, or of all; no other partition is opened."""
        current = self.folders()
        paths = [current[name] for name in names or self.lists if name in current]
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def totals(self, *measures: Column) -> DataFrame:
        """One row per partition, empty ones included: ``partition_name`` and the measures."""
        parts = [self.read(name).agg(*measures).select(F.lit(name).alias("partition_name"), "*") for name in self.lists]
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result
