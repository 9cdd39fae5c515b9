"""Turn order sheets, which pack all products of an order into one row, into tables.

A sheet row has lists paired by position: the third quantity belongs to the third SKU. That
only holds if all lists are equally long, so a row whose lists aren't is set aside whole
instead of being padded, and so are all rows of an order id that comes up twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import materialize

UNEQUAL, REPEATED = "lists differ in length", "order id is repeated"


def checked_rows(sheet: DataFrame, key: str, lists: list[str]) -> DataFrame:
    """The sheet with ``reason``: why a row can't be unpacked, or null. A missing list is
    shorter than any other; rows without a key each stand for themselves."""
    sizes = [F.coalesce(F.array_size(c), F.lit(-1)) for c in lists]
    equal = reduce(Column.__and__, [size == sizes[0] for size in sizes[1:]], sizes[0] >= 0)
    keys = sheet.groupBy(key).agg(F.count(F.lit(1)).alias("__rows")).where(F.col(key).isNotNull() & (F.col("__rows") > 1)).select(key, "__rows")
    reason = F.when(~equal, UNEQUAL).when(F.col("__rows").isNotNull(), REPEATED)
    return sheet.join(keys, key, "left").withColumn("reason", reason).drop("__rows")


def normalized_orders(sheet: DataFrame) -> dict[str, DataFrame]:
    """Tables from a sheet (order_id, customer_id, skus, names, quantities): ``orders``,
    ``products``, ``order_lines`` with each order and SKU once, quantities added up, and
    ``bad_rows``, the rows set aside with their reason.

    A SKU listed under several names keeps the last one in code-point order."""
    rows = materialize(checked_rows(sheet, "order_id", ["skus", "names", "quantities"]))
    good = rows.where("reason IS NULL")
    lines = good.select("order_id", F.inline(F.arrays_zip("skus", "names", "quantities")))
    return {"orders": good.select("order_id", "customer_id"),
            "products": lines.groupBy(F.col("skus").alias("sku")).agg(F.max("names").alias("name")),
            "order_lines": lines.groupBy("order_id", F.col("skus").alias("sku")).agg(F.sum("quantities").alias("quantity")),
            "bad_rows": rows.where("reason IS NOT NULL")}
