"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 14
LONGEST_GRAM = 3
MAX_LANGUAGES = 256
UNDETERMINED = "und"
BATCH_CHARS = 1 << 19


def gram_buckets(text: str) -> np.ndarray:
    """Hash bucket of every run of one to three characters in the lower-cased text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    found, run = [], np.zeros(len(codes), dtype=np.uint32)
    for n in range(min(LONGEST_GRAM, len(codes))):
        run = run[:len(codes) - n] * np.uint32(0x01000193) + codes[n:]
        found.append((run * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint32)


def slices(text: str):
    """A very long text in pieces, so that its n-grams never stand in memory all at once."""
    for at in range(0, len(text), BATCH_CHARS):
        yield text[at:at + BATCH_CHARS + LONGEST_GRAM - 1] if at + BATCH_CHARS < len(text) else text[at:]


def gram_counts(docs: DataFrame, text_column: str, language_column: str) -> DataFrame:
    """``(language, bucket, n)`` over all labelled texts; bucket -1 counts the texts."""
    def count(batches):
        tables: dict[str, np.ndarray] = {}

        def rows():
            for language, table in tables.items():
                used = np.flatnonzero(table)
                yield pd.DataFrame({"language": language, "bucket": used - 1, "n": table[used]})
            tables.clear()

        for batch in batches:
            for text, language in zip(batch["text"], batch["language"]):
                if language not in tables and len(tables) >= MAX_LANGUAGES:
                    yield from rows()
                table = tables.setdefault(language, np.zeros(BUCKETS + 1, dtype=np.int64))
                table[0] += 1
                for part in slices(text):
                    table[1:] += np.bincount(gram_buckets(part), minlength=BUCKETS)
        yield from rows()

    known = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("language")).na.drop()
    return (known.mapInPandas(count, "language string, bucket int, n long")
            .groupBy("language", "bucket").agg(F.sum("n").alias("n")))


class LanguageModel:
    """Log-probabilities of each bucket in each language; at most MAX_LANGUAGES x BUCKETS
    numbers, whatever the size of the corpus, so they can go to every executor."""

    def __init__(self, languages: list[str], weights: np.ndarray, prior: np.ndarray):
        self.languages, self.weights, self.prior = languages, weights, prior

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of each language for each text, given that it is one of them."""
        total = np.tile(self.prior, (len(texts), 1))
        grams, rows, held = [], [], 0

        def add():
            flat, row = np.concatenate(grams), np.repeat(rows, [len(g) for g in grams])
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(row, weights=self.weights[k][flat], minlength=len(texts))

        for i, text in enumerate(texts):
            for part in slices(text):
                grams.append(gram_buckets(part))
                rows.append(i)
                held += len(part)
                if held >= BATCH_CHARS:
                    add()
                    grams, rows, held = [], [], 0
        if grams:
            add()
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)


def learn_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from every row that has a text and a language. Only the summed counts reach
    the driver. Raises ValueError beyond MAX_LANGUAGES distinct labels."""
    counts = gram_counts(docs, text_column, language_column)
    rows = counts.limit(MAX_LANGUAGES * (BUCKETS + 1) + 1).toPandas()
    languages = sorted(rows["language"].unique())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    table = np.zeros((len(languages), BUCKETS + 1))
    table[np.searchsorted(languages, rows["language"]) if languages else [], rows["bucket"] + 1] = rows["n"]
    texts, grams = table[:, 0], table[:, 1:] + 0.5
    return LanguageModel(languages, np.log(grams / grams.sum(axis=1, keepdims=True)), np.log(texts / max(texts.sum(), 1)))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` (its probability, 0 to 1) for each whole text.

    ``und`` with score 0 stands for a null text, one without any letter, and for every
    text if the model knows no language. Of equally likely languages the first by name wins.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        own = shared.value
        names = np.full(len(texts), UNDETERMINED, dtype=object)
        score = np.zeros(len(texts))
        use = [i for i, t in enumerate(texts) if t and own.languages and any(map(str.isalpha, t))]
        if use:
            found = own.scores([texts.iloc[i] for i in use])
            best = found.argmax(axis=1)
            names[use] = np.array(own.languages, dtype=object)[best]
            score[use] = found[np.arange(len(use)), best]
        return pd.DataFrame({"lang_pred": names, "score": score})

    return predict(text)


def held_out(id_column: Column) -> Column:
    """Whether a document is kept for measuring: a third of all ids, fixed by their CRC.
    A null id is never held out."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every document from its text alone, learning only from
    labelled documents that are not held out: ``doc_id``, ``held_out``, ``lang_pred``,
    ``score``. Repeated rows each get their own, equal, prediction."""
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        predicted_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
