"""Near-duplicate groups from 64-bit SimHash fingerprints.

Documents with equal fingerprints are one node. Two fingerprints are linked if they differ
in at most two bits, and a group is everything reachable over links.

Candidates come from the pigeonring principle. Cut the 64 bits into a ring of three
segments: if two fingerprints differ in at most two bits, then some segment starts a chain
whose running differences stay within the proportional budgets 2/3, 4/3 and 2, that is 0,
1 and 2 bits. So that segment is equal and one half of the next segment is equal too. The
equal parts, about 32 bits, are the key by which candidates meet; the chain condition is
then tested as a whole before the full Hamming distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quarry.operators.graphs import connected_components
from quarry.operators.ordering import materialize

MAX_DISTANCE = 2
SHINGLE_WORDS = 3
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and number of bits
SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number: a bit is set if it is
    set in more than half of the shingles' XXH64 values (seed 42). Repeated shingles count
    each time; a text with fewer words has one shingle, one without words gives zero."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    text_bytes = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]).tolist()
    starts = [0, *ends[:-1]]
    spans = list(zip(starts, ends[words - 1:])) or [(0, ends[-1])]
    set_bits = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(spans), SHINGLES_AT_ONCE):
        values = np.array([digest(text_bytes[a:b - 1], 42) for a, b in spans[at:at + SHINGLES_AT_ONCE]], dtype=">u8")
        set_bits += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(spans)).view(">i8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    """Fingerprint of each text."""
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def _bits(value: Column, first: int, count: int) -> Column:
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << count) - 1))


def _keys(value: Column) -> Column:
    """The six keys of a fingerprint: an equal segment with either half of the next one."""
    keys = []
    for i, (first, count) in enumerate(SEGMENTS):
        start, length = SEGMENTS[(i + 1) % 3]
        half = length // 2
        for h, (at, size) in enumerate(((start, half), (start + half, length - half))):
            keys.append(F.struct(F.lit(2 * i + h).alias("chain"),
                                 F.shiftleft(_bits(value, first, count), 11).bitwiseOR(_bits(value, at, size)).alias("part")))
    return F.array(*keys)


def _within_budgets(a: Column, b: Column, chain: Column) -> Column:
    """Chain condition and full distance for two fingerprints that share the key ``chain``."""
    differ = a.bitwiseXOR(b)
    second = F.lit(False)
    for i in range(3):
        start, length = SEGMENTS[(i + 1) % 3]
        second = second | ((F.floor(chain / 2) == i) & (F.bit_count(_bits(differ, start, length)) <= 1))
    return second & (F.bit_count(differ) <= MAX_DISTANCE)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect the same fingerprints as all pairs within two bits do.

    ``prints`` has one column, ``fingerprint``, without repeats. Where just two
    fingerprints share a key, the pair is tested. A key may also gather very many: listing
    their pairs would grow with the square of the group, so each of them names itself and
    its 64 neighbours at one bit instead. Two fingerprints are within two bits exactly if
    they name a common neighbour, and all that name one are linked to the smallest of them.
    """
    keyed = prints.select("fingerprint", F.explode(_keys(F.col("fingerprint"))).alias("key"))
    shared = materialize(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("a"),
                                                  F.max("fingerprint").alias("b")).where("n > 1"))
    pairs = shared.where("n = 2").where(_within_budgets(F.col("a"), F.col("b"), F.col("key.chain"))).select("a", "b")
    crowded = keyed.join(shared.where("n > 2").select("key"), "key", "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    named = crowded.select("fingerprint", F.explode(F.transform(flips, lambda bit: F.col("fingerprint").bitwiseXOR(bit))).alias("neighbour"))
    # Every neighbour's smallest name, spread back over those that named it.
    least = named.groupBy("neighbour").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("z")).where("a < z").select("neighbour", "a")
    stars = named.join(least, "neighbour").where("fingerprint != a").select("a", F.col("fingerprint").alias("b"))
    return pairs.unionByName(stars).distinct()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the id, ``fingerprint`` (16 hex digits), ``component_id`` (the
    smallest id in its group, its own if it is alone), ``text_hash`` and ``group_print``
    (a number that names the group even where ids are null).

    Null and blank texts have the fingerprint zero and are linked like all others. Rows
    without an id can belong to groups but never name them; a group of only such rows has
    a null ``component_id``. Repeated rows are returned as often as they come.
    """
    printed = materialize(docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash"),
                                      fingerprints(F.col(text_column)).alias("fingerprint")))
    nodes = materialize(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(nodes.select("fingerprint")))
    labelled = nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    # Only linked fingerprints have to look for the smallest id of their group.
    first = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(first, "component").select("fingerprint", "component", "component_id")
    return printed.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id",
        "text_hash", F.col("component").alias("group_print"))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one document of each group: the row whose id names the group. Columns stay."""
    groups = near_duplicate_groups(docs, id_column, text_column)
    keep = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("group_print").agg(F.min(F.struct("doc_id", "text_hash")).alias("row")).select("row.*"))
    key = lambda doc_id, text_hash: F.xxhash64(F.coalesce(doc_id.cast("string"), F.lit("")), text_hash)
    kept = docs.withColumn("__row_key", key(F.col(id_column), F.xxhash64(text_column))).join(
        keep.select(key(F.col("doc_id"), F.col("text_hash")).alias("__row_key")), "__row_key", "left_semi")
    return kept.dropDuplicates(["__row_key"]).drop("__row_key")
