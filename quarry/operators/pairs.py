"""Counts of what occurs together, without ever listing the pairs of a group.

The items are dealt into blocks, and each pair of blocks is a cell with its own small table
of counts. A group sends each item once to every cell that can hold one of its pairs, so
its rows grow with its size, not with the square. Pairs leave a cell already counted.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import materialize, with_position

BLOCK_ITEMS = 2048  # a cell counts in a table of this many rows and columns
CELL_ROWS = 1 << 20


def count_cell(rows: pd.DataFrame, low: int, high: int, blocks: int) -> pd.DataFrame:
    """``a, b, together`` for the item numbers of one cell: ``a`` of block ``low``, ``b`` of
    block ``high``, counted over the groups in ``rows``."""
    rows = rows.sort_values("grp", kind="stable")
    item = rows["item"].to_numpy()
    block, place = item % blocks, item // blocks
    counts = np.zeros((place.max() + 1, place.max() + 1), dtype=np.int64)
    starts = np.flatnonzero(np.diff(rows["grp"].to_numpy(), prepend=-1))
    for at, end in zip(starts, np.append(starts[1:], len(rows))):
        own, places = block[at:end], place[at:end]
        counts[np.ix_(places[own == low], places[own == high])] += 1
    if low == high:
        np.fill_diagonal(counts, 0)
    a, b = np.nonzero(counts)
    return pd.DataFrame({"a": a * blocks + low, "b": b * blocks + high, "together": counts[a, b]})


def counted_together(df: DataFrame, group: str, item: str) -> DataFrame:
    """``item, companion, together, total``: for each ordered pair of different items, in how many
    groups both occur, and in how many ``item`` does. Repeats within a group count once;
    rows without a group or an item are left out."""
    rows = df.select(F.col(group).alias("grp"), F.col(item).alias("item")).na.drop().distinct()
    rows = materialize(rows)
    items = materialize(with_position(rows.groupBy("item").agg(F.count(F.lit(1)).alias("total")), [F.col("item")], "number"))
    groups = with_position(rows.select("grp").distinct(), [F.col("grp")], "grp_number")
    sizes = items.agg(F.count(F.lit(1)).alias("items"), F.sum("total").alias("rows")).first()
    blocks = math.ceil(sizes.items / BLOCK_ITEMS) or 1
    parts = math.ceil((sizes.rows or 0) * 2 / blocks / CELL_ROWS) or 1

    own = F.pmod("item", F.lit(blocks)).cast("int")
    numbered = (rows.join(items.select("item", "number"), "item").join(groups, "grp")
                .select(F.col("grp_number").alias("grp"), (F.col("number") - 1).alias("item")))
    cells = (numbered.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select("grp", "item", F.pmod("grp", F.lit(parts)).alias("part"), F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high")))

    def count(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        return count_cell(found, int(key[1]), int(key[2]), blocks)

    half = cells.groupBy("part", "low", "high").applyInPandas(count, "a long, b long, together long")
    # A cell of two different blocks holds each pair once, one of a block with itself both ways round.
    turned = F.when(F.pmod("a", F.lit(blocks)) == F.pmod("b", F.lit(blocks)), F.array(F.struct("a", "b"))).otherwise(
        F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    pairs = half.groupBy("a", "b").agg(F.sum("together").alias("together")).select(F.explode(turned).alias("pair"), "together")
    named = lambda side, name: items.select((F.col("number") - 1).alias(side), F.col("item").alias(name), *(["total"] if side == "a" else []))
    return (pairs.select("pair.a", "pair.b", "together").join(named("a", "item"), "a").join(named("b", "companion"), "b")
            .select("item", "companion", "together", "total"))
