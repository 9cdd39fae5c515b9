"""Find benchmark items that leaked into training documents.

The test items are the indexed side: an inverted BM25 index with one posting for each term
of an item. Every passage of every document is a query against it. Impacts are divided by
the score that an item reaches with its own text, so one threshold suits short and long
items alike.

Retrieval works like WAND with a block of postings for each item. The bound of a block says
how much all the frequent terms together can add to the item. Only the lists of the other,
telling terms are opened for each passage; a pair of passage and item whose opened impacts
and bound stay under the threshold is skipped on that proof, and only for what remains the
whole score is worked out. What reaches the threshold is then verified word by word.

An item of fewer than five words says too little: "Paris" leaks into every text about Paris.
Such items aren't searched for; ``unsearchable_items`` lists them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import materialize

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
MIN_SCORE = 0.7
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
MIN_ANSWER_WORDS = 0.5
UNOPENED = 0.3  # at most this part of an item's own score lies in lists that stay closed
PART_WORDS = 64  # longer items are indexed in parts of this many words
INDEXED_AT_ONCE = 100_000  # rows of the benchmark in one index, which goes to every executor


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}


class ItemIndex:
    """BM25 index over the test items; its size depends on the benchmark alone."""

    def __init__(self, items: list[tuple]):
        """``items`` holds an id, a text and, where there is one, an answer each."""
        self.ids, self.words, self.answers, self.texts = [], [], [], []
        for item_id, text, *answers in items:
            words = WORD.findall(text.lower())
            answer = WORD.findall(" ".join(filter(None, answers)).lower())
            if len(words) < SHINGLE_WORDS:
                continue
            for at in range(0, len(words), PART_WORDS):
                # A short last part joins the one before it.
                if at and len(words) - at < PART_WORDS // 2:
                    break
                end = at + PART_WORDS if len(words) - at >= 1.5 * PART_WORDS else len(words)
                self.ids.append(item_id)
                self.words.append(_shingles(words[at:end]))
                self.answers.append(set(answer) if end == len(words) else set())
                self.texts.append(words[at:end])
        self.step = max([PART_WORDS, *map(len, self.texts)])
        self._weigh()

    def _weigh(self) -> None:
        counts = [Counter(words) for words in self.texts]
        found_in = Counter(term for c in counts for term in c)
        mean = sum(map(len, self.texts)) / max(1, len(self.texts))
        self.terms = {term: i + 1 for i, term in enumerate(found_in)}
        self.impacts: list[dict[int, float]] = []
        lists: list[list[tuple[int, float]]] = [[] for _ in range(len(self.terms) + 1)]
        self.closed = np.zeros(len(counts))
        for item, (count, words) in enumerate(zip(counts, self.texts)):
            norm = K1 * (1 - B + B * len(words) / mean)
            raw = {t: np.log1p((len(counts) - found_in[t] + 0.5) / (found_in[t] + 0.5)) * n * (K1 + 1) / (n + norm)
                   for t, n in count.items()}
            total = sum(raw.values())
            self.impacts.append({self.terms[t]: w / total for t, w in raw.items()})
            for term in sorted(raw, key=lambda t: (-found_in[t], t)):
                share = raw[term] / total
                if self.closed[item] + share <= UNOPENED:
                    self.closed[item] += share
                else:
                    lists[self.terms[term]].append((item, share))
        self.sizes = np.array([len(x) for x in lists], dtype=np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]])
        self.items = np.array([i for x in lists for i, _ in x], dtype=np.int64)
        self.shares = np.array([s for x in lists for _, s in x], dtype=np.float64)

    def candidates(self, terms: np.ndarray) -> list[tuple[int, int]]:
        """Pairs of passage and item that may reach the threshold. Passage ``p`` holds the
        words from ``p * step`` on, two steps long, so each item lies whole in some passage."""
        at = np.flatnonzero(self.sizes[terms])
        sizes = self.sizes[terms[at]]
        posting = np.arange(sizes.sum()) + np.repeat(self.starts[terms[at]] - np.cumsum(sizes) + sizes, sizes)
        passage, item, share = np.repeat(at // self.step, sizes), self.items[posting], self.shares[posting]
        pairs = np.concatenate([passage, passage[passage > 0] - 1]) * len(self.ids) + np.concatenate([item, item[passage > 0]])
        pairs, which = np.unique(pairs, return_inverse=True)
        opened = np.bincount(which, weights=np.concatenate([share, share[passage > 0]]), minlength=len(pairs))
        pairs = pairs[opened + self.closed[pairs % max(1, len(self.ids))] >= MIN_SCORE - 1e-9]
        return [divmod(int(p), len(self.ids)) for p in pairs]

    def search(self, text: str) -> list[dict]:
        """Every item that leaked into ``text``, with its best score and overlap."""
        words = WORD.findall(text.lower())
        terms = np.array(list(map(self.terms.get, words, repeat(0))), dtype=np.int64)
        found: dict[int, tuple[float, float]] = {}
        for passage, item in self.candidates(terms) if len(words) and self.ids else ():
            span = slice(passage * self.step, (passage + 2) * self.step)
            impacts = self.impacts[item]
            score = sum(impacts.get(t, 0.0) for t in set(terms[span].tolist()))
            if score < MIN_SCORE - 1e-9:
                continue
            near = words[span]
            overlap = len(self.words[item] & _shingles(near)) / len(self.words[item])
            answer = self.answers[item]
            if overlap >= MIN_OVERLAP and len(answer.intersection(near)) >= MIN_ANSWER_WORDS * len(answer):
                found[self.ids[item]] = max(found.get(self.ids[item], (0.0, 0.0)), (min(score, 1.0), overlap))
        return [{"item_id": i, "score": s, "overlap": o} for i, (s, o) in sorted(found.items())]


def _items(benchmark: DataFrame) -> DataFrame:
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    return benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text", answer.alias("answer")).distinct()


def unsearchable_items(benchmark: DataFrame) -> DataFrame:
    """Items with too few words to tell a leak from a coincidence."""
    return _items(benchmark).where(F.size(F.regexp_extract_all("text", F.lit(r"(?U)\w+"), F.lit(0))) < SHINGLE_WORDS)


def item_indexes(benchmark: DataFrame, at_once: int = INDEXED_AT_ONCE) -> Iterator[ItemIndex]:
    """Indexes over the items of a benchmark (``item_id``, ``text`` and, if it has that column,
    ``answer``), each of about ``at_once`` rows. A benchmark of any usual size makes one.
    Rows without an id or text are left out and repeated rows count once."""
    rows = _items(benchmark)
    parts = max(1, math.ceil(rows.count() / at_once))
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        yield ItemIndex(sorted(((r.item_id, r.text, r.answer) for r in own), key=lambda item: (item[0], item[1], item[2] or "")))


def leaked_items(text: Column, index: ItemIndex) -> Column:
    """Array of ``(item_id, score, overlap)`` for each text; empty for clean, empty and null
    texts. ``score`` is BM25 as a part of the item's own, ``overlap`` the part of the item's
    five-word shingles that the passage has."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(index)

    @F.pandas_udf("array<struct<item_id: long, score: double, overlap: double>>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.search(t) if t else [] for t in texts], dtype=object)

    return search(text)


def leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", at_once: int = INDEXED_AT_ONCE) -> DataFrame:
    """One row for each document and benchmark item found in it: the document's id,
    ``item_id``, ``score`` and ``overlap``. Repeated documents are reported each time.

    If the benchmark has answers, half of an answer's words must be near the item too."""
    found = None
    for index in item_indexes(benchmark, at_once):
        own = docs.select(F.col(id_column), F.explode(leaked_items(F.col(text_column), index)).alias("leak")).select(id_column, "leak.*")
        # With several indexes each search is stored, so that no task holds two of them.
        found = own if found is None else materialize(found).unionByName(materialize(own))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", at_once: int = INDEXED_AT_ONCE) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns."""
    clean = None
    for index in item_indexes(benchmark, at_once):
        rest = docs if clean is None else materialize(clean)
        clean = rest.select(F.struct("*").alias("row"), F.size(leaked_items(F.col(text_column), index)).alias("n")).where("n = 0").select("row.*")
    return clean
