"""Exact top-k search by inner product over whole-number vectors.

Queries meet all vectors in blocks: every block of vectors is joined to every block of
queries, and each such cell has a bounded number of rows. Inside a cell the components form
an impact-ordered index. Postings are grouped into segments by quantised impact (the power
of two below the component's size) and added to the scores segment by segment, largest
impact first. What the open segments can still change is bounded by the length of the rest
of a vector. A query stops only when that bound proves that few vectors can still be among
its best; those are scored again exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import materialize

BLOCK_COMPONENTS = 1 << 20  # of all vectors in a block
BLOCK_QUERIES = 1 << 11
QUERIES_AT_ONCE = 128
WORTH_A_TEST = 0.2  # bounds are tested once this share of the vectors' length is open
HITS = "query_id long, query_key long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``parts``, each component as floor(scale * x). Left out: rows without an
    id, null vectors, and vectors with a null, NaN or infinite component. Rows that agree in
    id and vector are one."""
    bad = F.exists(vector_column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & ~bad)
            .select(F.col(id_column).alias("vec_id"), F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("parts")).distinct())


def matrix(parts: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    table = np.zeros((len(parts), width), dtype=np.int64)
    for row, values in zip(table, parts):
        row[:len(values)] = values
    return table


def impact_segments(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The index of a block, largest impact first. Each segment has the rows with a posting in
    it, their postings, and for every row the length of what later segments hold."""
    impact = np.frexp(np.abs(vectors).astype(np.float64))[1]
    rest, segments = (vectors.astype(np.float64) ** 2).sum(axis=1), []
    for level in sorted(set(np.unique(impact)) | {0}, reverse=True):
        held = (impact == level) & (vectors != 0)
        rows = np.flatnonzero(held.any(axis=1))
        postings = np.where(held[rows], vectors[rows], 0).astype(np.float64)
        rest[rows] = np.maximum(rest[rows] - (postings ** 2).sum(axis=1), 0)
        if len(rows) or not level:
            segments.append((rows, postings, np.sqrt(rest)))
    return segments


def best_in_block(segments: list, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
    """Yield ``(query row, vector rows, scores)``: the exact best k vectors for each query
    beside those that carry the query's own id, ties to the smaller id.

    Vectors that the bound rules out for every open query leave the search."""
    waiting, left = np.arange(len(queries)), np.arange(len(vectors))
    scores = np.where(query_ids[:, None] == ids[None, :], -np.inf, 0.0)
    wanted, few = queries.astype(np.float64), max(4 * k, len(vectors) // 64)
    lengths, start = np.sqrt((wanted ** 2).sum(axis=1)), np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1)).mean()
    for number, (rows, postings, rest) in enumerate(segments, 1):
        last = number == len(segments)
        if len(left) == len(vectors) == len(rows):
            scores += wanted[waiting] @ postings.T
        else:
            _, at, own = np.intersect1d(left, rows, assume_unique=True, return_indices=True)
            scores[:, at] += wanted[waiting] @ postings[own].T
        if not last and rest[left].mean() > WORTH_A_TEST * start:
            continue
        slack = lengths[waiting, None] * rest[left] * (1 + 1e-9)
        kth = max(0, len(left) - k)
        least = np.partition(scores - slack, kth, axis=1)[:, kth]
        possible = (scores + slack >= least[:, None]) & (scores > -np.inf)
        done = (possible.sum(axis=1) <= few) | last
        for q, members in zip(waiting[done], possible[done]):
            found = left[members]
            exact = vectors[found] @ queries[q]
            best = np.lexsort((ids[found], -exact))[:k]
            yield q, found[best], exact[best]
        if done.all():
            break
        needed = possible[~done].any(axis=0)
        waiting, left, scores = waiting[~done], left[needed], scores[~done][:, needed]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``vectors`` (as whole_vectors gives
    them) that ``is_query`` selects, the k largest inner products with rows of another id.

    Ties go to the smaller id; with fewer candidates all are returned. Of vectors of unequal
    length the common components count. If an id carries several vectors, each is a
    candidate and, as a query, has a ranking of its own.
    """
    vectors = materialize(vectors.withColumn("row_key", F.xxhash64("vec_id", "parts")))
    sizes = vectors.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_query).alias("q"), F.max(F.size("parts")).alias("width")).first()
    width = sizes.width or 0
    blocks, query_blocks = math.ceil(sizes.n * max(width, 1) / BLOCK_COMPONENTS) or 1, math.ceil(sizes.q / BLOCK_QUERIES) or 1
    own = lambda n: F.pmod("row_key", F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = vectors.where(is_query).select("vec_id", "row_key", "parts", own(query_blocks).alias("query_block")).withColumn("block", every(blocks))
    stored = vectors.select("vec_id", "parts", own(blocks).alias("block")).withColumn("query_block", every(query_blocks))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            table, ids = matrix(candidates["parts"], width), candidates["vec_id"].to_numpy()
            wanted, query_ids, keys = matrix(queries["parts"], width), queries["vec_id"].to_numpy(), queries["row_key"].to_numpy()
            segments = impact_segments(table)
            for at in range(0, len(wanted), QUERIES_AT_ONCE):
                span = slice(at, at + QUERIES_AT_ONCE)
                for q, rows, scores in best_in_block(segments, table, ids, wanted[span], query_ids[span], k):
                    found.append(pd.DataFrame({"query_id": query_ids[at + q], "query_key": keys[at + q], "vec_id": ids[rows], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "query_key", "vec_id", "score")})

    hits = asked.groupBy("block", "query_block").cogroup(stored.groupBy("block", "query_block")).applyInPandas(search, HITS)
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
