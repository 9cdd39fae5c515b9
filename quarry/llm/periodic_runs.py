"""Find passages that repeat one stretch of words over and over.

A run is a stretch of words in which every word equals the one ``period`` places before it,
at least four periods and six words long, and which can't be made longer on either side.

The search reads the words from left to right. Each position looks up where its context, the
next few words, last occurred; the distance is its lag. As long as neighbouring positions have
the same lag, the match on that diagonal grows, and as soon as the lag changes the diagonal has
ended and the run is emitted if it is long enough.

Looking up single words would open a diagonal for every pair of equal words. A context keeps
them sparse: if it is at least one period long, then inside a run its last occurrence lies
exactly one period back, so one lag a position is enough. Periods are therefore searched in
classes, (4, 8], (8, 16] and so on, each with contexts as long as its largest period. No
period can follow once all contexts of a class differ, which ends the search early for
ordinary text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
RUNS = "array<struct<start: long, length: long, period: long>>"


def lags(contexts: list[int]) -> list[int]:
    """Distance from each position to the last earlier one with the same context; more than
    the position itself if there is none."""
    last = [-len(contexts) - 1] * len(contexts)
    found = []
    for at, context in enumerate(contexts):
        found.append(at - last[context])
        last[context] = at
    return found


def ended_diagonals(distances: list[int], shortest: int, longest: int):
    """Yield ``(first position, last position, lag)`` when positions stop sharing a lag
    between ``shortest`` and ``longest``."""
    active, since = 0, 0
    for at, lag in enumerate(distances):
        if lag != active:
            if shortest <= active <= longest:
                yield since, at - 1, active
            active, since = lag, at
    if shortest <= active <= longest:
        yield since, len(distances) - 1, active


def numbered(values) -> list[int]:
    """Equal values get equal numbers, counted from 0 by first occurrence."""
    numbers: dict = {}
    return [numbers.setdefault(v, len(numbers)) for v in values]


def runs(words: list, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period. Time and memory grow
    with the number of words times the logarithm of the longest period, also where a text
    holds nothing but one word. ``min_periods`` must be 3 or more."""
    found, size, contexts = [], 1, numbered(words)
    while min_periods * (size // 2 + 1) <= len(words) and max(contexts) + 1 < len(contexts):
        for first, last, period in ended_diagonals(lags(contexts), size // 2 + 1, size):
            length = last + size - first + period
            if length >= max(min_words, min_periods * period):
                found.append((first - period, length, period))
        contexts = numbered(zip(contexts, contexts[size:]))
        size *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, found: list[tuple[int, int, int]]) -> list:
    """The words without those that a run repeats: its first period stays."""
    keep = bytearray(b"\x01") * len(words)
    for start, length, period in found:
        keep[start + period:start + length] = bytes(length - period)
    return [word for word, kept in zip(words, keep) if kept]


def word_runs(text: Column) -> Column:
    """``runs`` and ``collapsed``, the text's words without the repeated ones, joined by a
    space. Words are parted by ASCII white space. A null text has no runs and collapses to
    an empty one."""
    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        found, rest = [], []
        for text in texts:
            words = (text or "").encode("utf-8", "replace").split()
            # The shortest run repeats five words in a row, which few texts do anywhere.
            steps = range(MIN_WORDS - 1)
            fives = set(zip(*(words[i:] for i in steps)))
            own = runs(words) if len(fives) < len(words) - len(steps) + 1 else []
            found.append([dict(zip(("start", "length", "period"), run)) for run in own])
            rest.append(b" ".join(without_repeats(words, own) if own else words).decode())
        return pd.DataFrame({"runs": pd.Series(found, dtype=object), "collapsed": pd.Series(rest, dtype=object)})

    return search(text)


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``runs`` (start, length and period in words) and
    ``collapsed``. Repeated rows are each searched; a document without words has no runs."""
    return (docs.select(F.col(id_column), word_runs(F.col(text_column)).alias("found"))
            .select(id_column, "found.runs", "found.collapsed"))


def run_digests(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Condense the result of ``periodic_runs`` for comparing two versions of a corpus: the
    number of runs, the longest one (of equal ones the first, then the shortest period) and
    SHA-256 digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("size"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    top = found.withColumn("longest", longest)
    return top.select(
        id_column, F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), (-F.col("longest.size")).alias("length"),
        F.col("longest.period").alias("period"), F.floor(-1000 * F.col("longest.size") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
