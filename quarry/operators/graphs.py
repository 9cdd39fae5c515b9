"""Groups of things that are linked, directly or through others, in graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edge table ``links(a, b)``; the component
    is named by its smallest node. Nodes are numbers or strings, and never null.

    Large-star and small-star steps take turns: the first hangs every larger neighbour of
    a node on the smallest node around it, the second does the same with its smaller
    neighbours. Every step keeps the components, and after a number of rounds that grows
    with the logarithm of their size each is one star. Nothing is gathered by node, so a
    hub with very many neighbours is no more than many rows.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
                edges.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least("v", F.min("u")).alias("m"))
        hung = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        least = hung.groupBy("v").agg(F.min("u").alias("m"))
        edges = materialize(hung.join(least, "v").select(F.explode(F.array(
            F.struct("v", F.col("m").alias("u")), F.struct(F.col("u").alias("v"), F.col("m").alias("u")))).alias("e"))
            .select("e.*").where("u != v").distinct())


def shared_item_groups(pairs: DataFrame, member: str, item: str) -> DataFrame:
    """``member``, ``group_id``, ``group_members`` and ``group_items`` for every member of a
    table of (member, item) pairs. Members are linked if they share an item; a group holds all
    that a chain of links connects, and its smallest member names it.

    Of each item only the links to its smallest member are made, which connect the same
    members as all pairs would. A null item links nobody; rows without a member are left out."""
    owned = materialize(pairs.where(F.col(member).isNotNull()).select(F.col(member).alias("member"), F.col(item).alias("item")).distinct())
    first = owned.where("item IS NOT NULL").groupBy("item").agg(F.min("member").alias("first"))
    linked = connected_components(owned.join(first, "item").select(F.col("member").alias("a"), F.col("first").alias("b")))
    members = owned.select("member").distinct().join(linked.withColumnRenamed("node", "member"), "member", "left").select(
        "member", F.coalesce("component", "member").alias("group_id"))
    # All members of an item are in one group, so its first member tells which.
    items = first.join(members, first["first"] == members["member"]).groupBy("group_id").agg(F.count(F.lit(1)).alias("group_items"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_members")).join(items, "group_id", "left")
    return members.join(sizes, "group_id").select(
        F.col("member").alias(member), "group_id", "group_members", F.coalesce("group_items", F.lit(0)).cast("long").alias("group_items"))
