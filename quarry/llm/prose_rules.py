"""Rules that tell running prose from symbol soup, tables, shouting and boilerplate.

The first rule needs only the text: enough words, and not too many of them in repeated
passages. The second compares the text with its language: how its characters spread over
classes (capitals, digits, symbols, punctuation, all others), and how often it uses each of
the language's commonest words. Both are histograms, and the Jensen-Shannon distance to the
language's own histogram (0 for equal ones, 1 for ones without anything in common) says how
unusual the text is. A short text strays far by chance alone, so each distance counts only
from a certain length on.

Everything is a column expression. The histograms of the languages come from one count of all
words; they have a fixed number of entries for each language.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[ \x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# The class of small letters and all else needs no search: it is what the others leave.
CLASSES = (f"[{SYMBOLS}]+", r"\p{Lu}+", r"\p{N}+", rf"[\p{{P}}&&[^{SYMBOLS}]]+")
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
COMMON_WORDS = 30
LANGUAGES = 100
MIN_CHARS_COMPARED = 100
MIN_WORDS_COMPARED = 50
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.5
REFERENCE = "map<string, struct<classes: array<double>, words: array<struct<word: string, share: double>>>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    """Sum of an array of doubles."""
    return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)


def chars_of(text: Column, pattern: str) -> Column:
    """How many characters of the text the pattern's matches cover."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def class_counts(text: Column) -> Column:
    """Characters of each class but the last, which is whatever else the words hold."""
    return F.array(*[chars_of(text, c) for c in CLASSES])


def repeated_words(words: Column) -> Column:
    """Words that lie in some window of five words which the text holds twice or more."""
    windows = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.slice(
        F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW_WORDS)])), 1, F.greatest(F.size(h) - WINDOW_WORDS + 1, F.lit(0))))

    def twice(found: Column) -> Column:
        """Places of the windows that occur again, in order: equal ones are neighbours once sorted."""
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: (F.get(s, k - 1).h == x.h) | F.coalesce(F.get(s, k + 1).h == x.h, F.lit(False))), lambda x: x.i)))

    # Each window adds the words up to the next one's start, at most its own five.
    covered = lambda at: F.aggregate(F.transform(at, lambda x, k: F.least(F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))),
                                     F.lit(0), lambda a, b: a + b)
    return let(windows, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(twice(found), covered))).cast("long")


def divergence(p: Column, q: Column) -> Column:
    """What one entry with the shares ``p`` and ``q`` adds to the Jensen-Shannon divergence."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    return (part(p, q) + part(q, p)) / 2


def language_histograms(docs: DataFrame, language_column: str = "lang", text_column: str = "text") -> str:
    """Histograms of the LANGUAGES languages with most words, as JSON: the share of each
    character class and of each of the commonest words. Learnt from all labelled texts, junk
    included, as most texts are sound."""
    words = (docs.where(F.col(language_column).isNotNull()).select(F.col(language_column).alias("lang"), F.explode(F.split(text_column, SPACE)).alias("word"))
             .where("word != ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    chars = F.concat(class_counts(F.col("word")), F.array(F.char_length("word")))
    sums = words.select("lang", "n", chars.alias("c")).groupBy("lang").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("c")[i] * F.col("n")) for i in range(len(CLASSES) + 1)]).alias("c"))
    # Lone signs come last; filtering them here would make Spark count the words twice.
    by_use = Window.partitionBy("lang").orderBy(~F.col("word").rlike(r"\p{L}"), F.desc("n"), "word")
    common = words.withColumn("place", F.row_number().over(by_use)).where(F.col("place") <= COMMON_WORDS)
    rows = (sums.orderBy(F.desc("n"), "lang").limit(LANGUAGES)
            .join(common.groupBy("lang").agg(F.collect_list(F.struct("word", F.col("n").alias("uses"))).alias("words")), "lang").collect())
    found = {}
    for row in rows:
        *known, every = row.c
        found[row.lang] = {"classes": [x / every for x in [*known, every - sum(known)]],
                           "words": [{"word": w.word, "share": w.uses / row.n} for w in row.words]}
    return json.dumps(found)


def distances(histograms: str) -> Column:
    """``classes`` and ``words``: the Jensen-Shannon distances between a document's histograms
    and its language's, or to the nearest language if the label is null. Null for a language
    without histograms. Reads the columns of ``text_measures``."""
    known = F.from_json(F.lit(histograms), REFERENCE)
    every_word = sorted({w["word"] for h in json.loads(histograms).values() for w in h["words"]})
    common = F.filter("words", lambda w: w.isin(every_word))
    rest = lambda counts: F.concat(counts, F.array(F.col("word_chars") - F.aggregate(counts, F.lit(0), lambda a, b: a + b)))

    def of_classes(shares: Column) -> Column:
        return total(F.zip_with(rest(F.col("class_chars")), shares, lambda n, q: divergence(n / F.col("word_chars"), q)))

    def of_words(shares: Column, used: Column) -> Column:
        pairs = F.transform(shares, lambda e: F.struct((F.size(F.filter(used, lambda w: w == e.word)) / F.col("n_words")).alias("p"), e.share.alias("q")))
        other = lambda x: divergence(1 - total(F.transform(x, lambda e: e.p)), 1 - total(F.transform(x, lambda e: e.q)))
        return let(pairs, lambda x: total(F.transform(x, lambda e: divergence(e.p, e.q))) + other(x))

    def nearest(all_known: Column) -> Column:
        compared = F.when(F.col("lang").isNull(), F.map_values(all_known)).otherwise(F.array(F.element_at(all_known, F.coalesce("lang", F.lit("")))))
        # Equal histograms can come out slightly below zero.
        least = lambda values: let(F.array_min(values), lambda v: F.when(v > 0, F.sqrt(v)).when(v.isNotNull(), 0.0))
        return let(common, lambda used: let(compared, lambda refs: F.struct(
            least(F.transform(refs, lambda r: of_classes(r.classes))).alias("classes"),
            least(F.transform(refs, lambda r: of_words(r.words, used))).alias("words"))))

    return F.when(F.col("n_words") > 0, let(known, nearest))


def text_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """What the rules look at: the id, ``lang``, ``words`` (parted by ASCII white space),
    ``n_words``, ``word_chars``, ``class_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier one) and ``n_repeat_words``. A null text counts as empty."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    return (docs.select(F.col(id_column), F.col(language_column).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text"))
            .select("*", F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"))
            .select(id_column, "lang", "words", F.size("words").cast("long").alias("n_words"),
                    F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    class_counts(text).alias("class_chars"),
                    let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                    repeated_words(F.col("words")).alias("n_repeat_words"))
            .withColumn("n_symbols", F.col("class_chars")[0].cast("long")))


def judged_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Every document with its measures, ``base_failed`` (too few words, or too many of them
    in repeated passages), ``class_distance`` and ``word_distance``, and ``kept``.

    A document is kept if it passes the first rule and neither distance, where its text is
    long enough for it, exceeds its limit. A language with too little text for histograms is
    judged by the first rule alone. Null, empty and blank texts fail; repeated rows are judged
    alike."""
    measured = text_measures(docs, id_column, text_column, language_column)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.select("*", failed.alias("base_failed"), distances(language_histograms(docs, language_column, text_column)).alias("distance"))
    strange = (((F.col("word_chars") >= MIN_CHARS_COMPARED) & (F.col("distance.classes") > MAX_CLASS_DISTANCE))
               | ((F.col("n_words") >= MIN_WORDS_COMPARED) & (F.col("distance.words") > MAX_WORD_DISTANCE)))
    return judged.select(id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~F.coalesce(strange, F.lit(False))).alias("kept"),
                         F.col("distance.classes").alias("class_distance"), F.col("distance.words").alias("word_distance"))
