"""Choose documents that resemble a target text collection, by importance resampling.

Every word falls into one of a fixed number of hash buckets. The target collection and the
corpus each give a distribution over the buckets; a document's weight is the mean logarithm
of how much likelier the target makes its words. Adding Gumbel noise to the weights and
taking the highest sums draws documents without replacement, likelier ones more often.

The draw never sorts the corpus. Scores are whole numbers and are stored once; the lowest
score that is still drawn is found by halving its possible range again and again, where each
step is an exact count over the stored scores. The same search over document ids then splits
the documents that tie at that score. Only the drawn rows are put in order.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import materialize, with_position

BUCKETS = 10_000
SEED = 2024
MIN_WORDS = 20
DRAWN_PERCENT = 10
CUTS_AT_ONCE = 15  # thresholds counted in one pass over the stored scores
# Words are made of ASCII letters (in lower case), digits and all other characters' bytes.
WORD_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else ord(" ") for b in range(256))


def word_buckets(text: str | None, buckets: int = BUCKETS) -> np.ndarray:
    """Hash bucket of every word of a text, in order."""
    words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    return np.fromiter(map(crc32, words), dtype=np.int64, count=len(words)) % buckets


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket. Every task adds up its own rows, so
    no more than one row a bucket and task is shuffled and one a bucket reaches the driver."""
    def count(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(word_buckets(text, buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = (texts.select(F.col(text_column).alias("text")).mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros(buckets, dtype=np.int64)
    table[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"]
    return table


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its share in the target over its share in the
    corpus, rounded down; every bucket counts once more than it was seen."""
    size, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = (target + 1.0) * (all_corpus + size) / ((corpus + 1.0) * (all_target + size))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def text_weight(text: Column, gains: np.ndarray) -> Column:
    """``n_features``, the number of words, and ``weight``, their mean gain rounded down; both
    are 0 for a text without words."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(gains)

    @F.pandas_udf("n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        own = shared.value
        found = [own[word_buckets(t, len(own))] for t in texts]
        return pd.DataFrame({"n_features": [len(g) for g in found], "weight": [int(g.sum()) // len(g) if len(g) else 0 for g in found]}, dtype="int64")

    return weigh(text)


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """1000 times a Gumbel variable fixed by the key, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def cutoff(rows: DataFrame, value: str, wanted: int) -> tuple[int, int] | None:
    """The largest whole number that at least ``wanted`` rows reach, and how many rows lie
    above it. None if there are fewer rows. Each pass counts the rows at several thresholds
    and narrows the range to what lies between two of them."""
    span = rows.agg(F.min(value).alias("low"), F.max(value).alias("high"), F.count(value).alias("n")).first()
    if span.n < wanted or span.n == 0:
        return None
    low, high, above = span.low, span.high + 1, 0  # enough rows reach low, too few reach high
    while high - low > 1:
        cuts = sorted({low + (high - low) * i // (CUTS_AT_ONCE + 1) for i in range(1, CUTS_AT_ONCE + 1)} - {low})
        counts = rows.agg(*[F.count_if(F.col(value) >= cut) for cut in cuts]).first()
        for cut, n in zip(cuts, counts):
            if n >= wanted:
                low = cut
            else:
                high, above = cut, n
                break
    return low, above


def is_drawn(scores: DataFrame, wanted: int) -> Column:
    """Condition that holds for the ``wanted`` rows of highest ``score``, ties to the smaller
    ``doc_id``; both hold whole numbers. Rows that repeat the very last id all meet it."""
    found = cutoff(scores, "score", wanted) if wanted else None
    if found is None:
        return F.lit(wanted > 0)
    score, above = found
    ties = scores.where(F.col("score") == score).select((-F.col("doc_id")).alias("smallness"))
    last = -cutoff(ties, "smallness", wanted - above)[0]
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= last))


def resampled(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Every document with ``doc_id`` (a whole number), ``n_features``, ``weight``, ``score``
    and ``rank``, its place among the drawn ones or null.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded down.
    Documents without an id have no score and are never drawn; repeated rows are drawn one by
    one. Null and blank texts have weight 0. If the target holds no words, no document is
    preferred for more than its own rare words."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.select("doc_id", text_weight(F.col("text"), gains).alias("found")).select("doc_id", "found.*")
    scored = materialize(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    eligible = (F.col("n_features") >= min_words) & F.col("score").isNotNull()
    wanted = scored.where(eligible).count() * percent // 100
    chosen = F.coalesce(eligible & is_drawn(scored.where(eligible), wanted), F.lit(False))
    ranked = with_position(scored.where(chosen), [F.desc("score"), F.asc("doc_id")], "rank")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
            .unionByName(scored.where(~chosen).withColumn("rank", F.lit(None).cast("long"))))
