"""Periodic runs, importance resampling and quality rules against plain Python versions, on
made-up rows that include nulls, blank and long texts, ties and repeated rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from quarry.llm import importance, periodic_runs, prose_rules

DOCS = "doc_id long, text string, lang string, found string, rank string, distance string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, words: int) -> str:
    common = "the of and to in a is that it was for on as with at by".split()
    return " ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 9))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    found = [(i, prose(rng, rng.randint(5, 150)), "en") for i in range(200)]
    found += [(300, "ab cd ef " * 9 + "ab end", "en"), (301, "same " * 30_000, "en"), (302, None, "en"), (303, "", None), (304, " \t\n\x0b", "en"), (305, "a", None),
              (306, "Line one here\nLine one here\n\nLine one here\r\n x", "en"), (307, "ÄÖ\x85ü x y　z", "xx"), (5, found[5][1], "en"), (5, found[5][1], "en"), (None, found[7][1], "en"),
              (308, "#### $$$$ %%%% **** |||| " * 2 + "&& << >> ## $$ %% ** || " * 8, "en"), (309, prose(rng, 90), None)]
    return [(*r, "f", "r", "d", "n") for r in found]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Try every period at every place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(6, 4 * period):
                part = words[at:at + length]
                if not any(part[p:] == part[:-p] for p in range(1, period)):
                    found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(4)
    for _ in range(3000):
        words = rng.choices("abc"[:rng.randint(1, 3)], k=rng.randint(0, 40))
        block = rng.choices("abcd", k=rng.randint(1, 9))
        words[5:5] = block * rng.randint(0, 6)
        assert periodic_runs.runs(words) == plain_runs(words)


def test_runs_of_documents(spark, docs, rows):
    got = {r.doc_id: r for r in periodic_runs.run_digests(periodic_runs.periodic_runs(docs)).collect()}
    assert (got[301].start, got[301].length, got[301].period, got[301].n_runs) == (0, 30_000, 1, 1)
    assert (got[300].start, got[300].length, got[300].period, got[300].exponent_milli) == (0, 28, 3, 9333)
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = plain_runs(words) if doc_id != 301 else [(0, 30_000, 1)]
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        rest = " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert got[doc_id].runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert got[doc_id].collapsed_sha256 == hashlib.sha256(rest.encode()).hexdigest()
        assert got[doc_id].n_runs == len(runs) and (got[doc_id].start is None) == (not runs)
    assert periodic_runs.periodic_runs(docs).count() == len(rows) and periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def plain_scores(rows, target: list[str], seed: int = 2024) -> dict:
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    buckets = lambda text: [crc32(w.encode()) % 10_000 for w in word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    have, want = Counter(b for r in rows for b in buckets(r[1])), Counter(b for t in target for b in buckets(t))
    found = {}
    for doc_id, text, *_ in rows:
        own = buckets(text)
        gains = [math.floor(1000 * math.log((want[b] + 1) * (have.total() + 10_000) / ((have[b] + 1) * (want.total() + 10_000)))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        uniform = (int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        found[doc_id] = len(own), weight, None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log(uniform)))
    return found


@pytest.mark.parametrize("percent", [0, 10, 55, 100])
def test_resampling_equals_a_full_sort(spark, docs, rows, percent):
    target = [prose(random.Random(3), 300), None, rows[3][1]]
    got = importance.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent).collect()
    expected = plain_scores(rows, target)
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter((r[0], *expected[r[0]]) for r in rows)
    able = sorted((-expected[r[0]][2], r[0]) for r in rows if r[0] is not None and expected[r[0]][0] >= 20)
    drawn = sorted((r["rank"], -r.score, r.doc_id) for r in got if r["rank"] is not None)
    assert drawn == [(i + 1, *pair) for i, pair in enumerate(able[:percent * len(able) // 100])]


def test_cutoff_splits_ties(spark):
    scores = spark.createDataFrame([(i, 7) for i in range(-50, 50)] + [(100, 9), (101, 1)], "doc_id long, score long")
    for wanted in (1, 2, 37, 101, 102):
        chosen = {r.doc_id for r in scores.where(importance.is_drawn(scores, wanted)).collect()}
        assert chosen == set([100, *range(-50, 50), 101][:wanted])
    nothing = scores.limit(0)
    assert importance.cutoff(nothing, "score", 1) is None
    empty = spark.createDataFrame([], DOCS)
    assert importance.resampled(empty, empty).count() == 0


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def plain_distance(p: list[float], q: list[float]) -> float:
    entropy = lambda x: -sum(v * math.log2(v) for v in x if v > 0)
    return math.sqrt(max(0.0, entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2))


def test_quality_measures_and_distances(spark, docs, rows):
    got = {r.doc_id: r for r in prose_rules.judged_texts(docs).collect()}
    labelled = [r for r in rows if r[2] == "en"]
    words = Counter(w for r in labelled for w in WORD.findall(r[1] or ""))
    common = sorted((w for w in words if re.search(r"[^\W\d_]", w)), key=lambda w: (-words[w], w))[:30]

    def shares(counts):
        """Common words first, all others together last."""
        return [counts[w] / counts.total() for w in common] + [1 - sum(counts[w] for w in common) / counts.total()]

    for doc_id, text, lang, *_ in rows:
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_measures(text), doc_id
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        if lang == "en" and row.n_words:
            assert row.word_distance == pytest.approx(plain_distance(shares(Counter(WORD.findall(text))), shares(words)), abs=1e-6)
    assert prose_rules.judged_texts(docs).count() == len(rows) and prose_rules.judged_texts(docs.limit(0)).count() == 0


def test_prose_is_kept_and_symbols_are_not(spark):
    rng = random.Random(2)
    texts = [prose(rng, 120) for _ in range(60)]
    junk = [" ".join(w + "###" for w in texts[0].split()), texts[1].upper(), " ".join(str(rng.random()) for _ in range(80)),
            " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(200))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts + junk)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in prose_rules.judged_texts(docs).where("kept").collect()}
    assert kept == set(range(60))
    # Without labels there is nothing to compare with, and only the first rule speaks.
    unlabelled = prose_rules.judged_texts(docs.selectExpr("doc_id", "text", "cast(null as string) as lang"))
    assert unlabelled.where("kept and class_distance is null").count() == 64
