"""Deal documents out to shards of nearly equal size, equal texts together.

Equal texts form a group that stays in one shard. Groups are packed best fit decreasing:
the largest first, each into the shard with the least room that still holds it. One packing
of everything would be one task, so it happens in two steps. The few groups that matter
for a shard as a whole are packed first. All others are hashed into blocks, and each block
is packed on its own into the room left in the shards, scaled down to the block. Only a
group that is larger than a shard is split.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import materialize

ROW_BYTES = 8
LARGE_PART = 500  # a group over this part of a shard is packed in the first step
BLOCK_GROUPS = 50_000
BLOCK_ROWS = 100_000


class BinTree:
    """Bins ordered by free room in an AVL tree: adding a bin and taking out the tightest one
    that holds a size each follow one path, whose length is the logarithm of the bins.

    A node is ``(bin, left, right, height)`` with ``bin`` as ``(room, number)``."""

    def __init__(self, bins):
        self.root = None
        for entry in bins:
            self.add(entry)

    @staticmethod
    def _node(entry, left, right):
        height = lambda node: node[3] if node else 0
        make = lambda e, l, r: (e, l, r, 1 + max(height(l), height(r)))
        if height(left) > height(right) + 1:
            top, outer, inner, _ = left
            if height(inner) > height(outer):
                return make(inner[0], make(top, outer, inner[1]), make(entry, inner[2], right))
            return make(top, outer, make(entry, inner, right))
        if height(right) > height(left) + 1:
            top, inner, outer, _ = right
            if height(inner) > height(outer):
                return make(inner[0], make(entry, left, inner[1]), make(top, inner[2], outer))
            return make(top, make(entry, left, inner), outer)
        return make(entry, left, right)

    def _with(self, node, entry):
        if node is None:
            return entry, None, None, 1
        own, left, right, _ = node
        return self._node(own, self._with(left, entry), right) if entry < own else self._node(own, left, self._with(right, entry))

    def _without(self, node, entry):
        own, left, right, _ = node
        if entry < own:
            return self._node(own, self._without(left, entry), right)
        if entry > own:
            return self._node(own, left, self._without(right, entry))
        if left is None or right is None:
            return left or right
        following = right
        while following[1]:
            following = following[1]
        return self._node(following[0], left, self._without(right, following[0]))

    def add(self, entry: tuple[float, int]) -> None:
        self.root = self._with(self.root, entry)

    def take(self, size: float) -> tuple[float, int]:
        """Remove and return the bin with the least room that holds ``size``; if none does,
        the one with the most room."""
        node, tightest, widest = self.root, None, None
        while node:
            if node[0][0] >= size:
                tightest, node = node[0], node[1]
            else:
                widest, node = node[0], node[2]
        chosen = tightest or widest
        self.root = self._without(self.root, chosen)
        return chosen


def best_fit(sizes: list[int], room: list[float]) -> list[int]:
    """Bin for each size, given in descending order: the tightest that holds it, else the
    one with the most room. ``room`` is updated."""
    bins = BinTree((free, i) for i, free in enumerate(room))
    chosen = []
    for size in sizes:
        free, i = bins.take(size)
        chosen.append(i)
        room[i] = free - size
        bins.add((room[i], i))
    return chosen


def sharded(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``law`` (always
    ``bytes``: shards are of nearly equal size), ``shard``, ``slot`` (from 0 in each shard,
    without gaps) and ``grown_shard`` (always null: this law does not keep rows in place when
    shards are added). A null text counts as an empty one; repeated rows each get a slot."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = materialize(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("text_key")))
    groups = materialize(rows.groupBy("text_key").agg(F.sum("size").alias("bytes")))
    total, = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()
    capacity = total / shards

    # Fewer groups than shards can be larger than a shard, so these are safe to send around.
    oversize = groups.where(F.col("bytes") > capacity).select("text_key", F.ceil(F.col("bytes") / (capacity / 4 or 1)).alias("cuts"))
    rows = rows.join(F.broadcast(oversize), "text_key", "left").withColumn("cut", F.coalesce(F.pmod(F.xxhash64("doc_id"), "cuts"), F.lit(0))).drop("cuts")
    cut = rows.join(F.broadcast(oversize), "text_key", "left_semi").groupBy("text_key", "cut").agg(F.sum("size").alias("bytes"))
    units = materialize(groups.where(F.col("bytes") <= capacity).select("text_key", F.lit(0).cast("long").alias("cut"), "bytes").unionByName(cut.select("text_key", F.col("cut").cast("long"), "bytes")))

    # At most shards * LARGE_PART units are that large.
    large = units.where(F.col("bytes") * LARGE_PART > capacity).orderBy(F.desc("bytes"), "text_key", "cut").collect()
    room = [float(capacity)] * shards
    placed = spark.createDataFrame([(u.text_key, u.cut, s) for u, s in zip(large, best_fit([u.bytes for u in large], room))], "text_key string, cut long, shard int")
    small = units.where(F.col("bytes") * LARGE_PART <= capacity)
    free = [max(r, 0.0) for r in room]
    share = [r / (sum(free) or 1) for r in free]
    blocks = math.ceil(small.count() / BLOCK_GROUPS) or 1

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["bytes", "text_key"], ascending=[False, True])
        bytes_here = float(block["bytes"].sum())
        return block[["text_key", "cut"]].assign(shard=best_fit(block["bytes"].tolist(), [s * bytes_here for s in share]))

    packed = small.withColumn("block", F.pmod(F.xxhash64("text_key", "cut"), F.lit(blocks))).groupBy("block").applyInPandas(pack, "text_key string, cut long, shard int")
    parts = math.ceil(rows.count() / (shards * BLOCK_ROWS)) or 1
    dealt = materialize(rows.join(packed.unionByName(placed), ["text_key", "cut"]).withColumn("part", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(parts))))

    # Slots: a count within each part of a shard, after all earlier parts of that shard.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_key")
    return dealt.withColumn("at", F.row_number().over(within)).join(starts.drop("n"), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("start") + F.col("at") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
