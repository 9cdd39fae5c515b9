"""Exact token counts for a byte-level BPE tokenizer, mostly without tokenizing.

A tokenizer of this kind cuts a text into pre-tokens and merges each of them alone. Which
vocabulary strings come out as a single token when merged alone is proved once, over the
whole vocabulary; pre-tokens among them count as one without further work.

A space before a visible character always starts a pre-token. Texts are therefore cut there
first, and the words of a batch of texts are numbered, so that each distinct word is looked
at once a batch and merged once while it is remembered.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The pre-token pattern of byte-level BPE, as published with the tokenizer family.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The character that stands for each byte in the vocabulary: printable ones for themselves.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
LETTERS = dict(zip(PRINTABLE + sorted(set(range(256)) - set(PRINTABLE)), map(chr, PRINTABLE + list(range(256, 324)))))
REMEMBERED = 400_000
TOKEN_LIMIT = 1024

# First UTF-8 bytes that no white space has: behind a space they start a word. Characters that
# share their first byte with a wide space stay with the word before, which counts the same.
VISIBLE = np.arange(256) > 0x20
VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def tokenizer_json(path: str | None = None) -> str:
    """Contents of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder named by
    TOKENIZER_DIR. They travel to the executors with the task."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def words_of(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The texts cut before each space that starts a word, and for each text the number of
    its first word, with the number of all words at the end. No text may be null."""
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if edges[0] == edges[-1]:
        return pa.array([], pa.large_string()), np.zeros(len(edges), np.int64)
    utf8 = np.frombuffer(data, np.uint8)[edges[0]:edges[-1]]
    cut = np.zeros(len(utf8) + 1, bool)
    cut[:-2] = (utf8[:-1] == 0x20) & VISIBLE[utf8[1:]]
    cut[edges - edges[0]] = True
    starts = np.flatnonzero(cut) + edges[0]
    return pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data), np.searchsorted(starts, edges)


class TokenCounter:
    """Counts tokens as the tokenizer's own library would give them, without added ones."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = self.tokenizer.model.tokenize
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.whole = {s for s, i in vocabulary.items() if [t.id for t in self.merge(s)] == [i]}
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of a string that starts and ends where pre-tokens do."""
        total = 0
        for token in PRE_TOKENS.findall(word):
            letters = "".join(map(LETTERS.__getitem__, token.encode()))
            total += 1 if letters in self.whole else len(self.merge(letters))
        return total

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each whole text; a null text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        words, first = words_of(texts)
        numbered = words.dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        sizes = []
        for word in numbered.dictionary.to_pylist():
            size = self.known.get(word)
            if size is None:
                size = self.known[word] = self.count_word(word)
            sizes.append(size)
        running = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64)[numbered.indices.to_numpy()])])
        found = np.diff(running[first])
        for mark in self.added:
            for i in np.flatnonzero(pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)):
                found[i] = len(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False))
        return found

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        return int(self.counts(pa.array([text], pa.large_string()))[0])


@lru_cache(maxsize=1)
def counter(definition: str) -> TokenCounter:
    """One counter for each Python worker."""
    return TokenCounter(definition)


def token_count(text: Column, definition: str) -> Column:
    """Tokens of each text; a null text has none."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(counter(definition).counts(texts), pa.int64())

    return count(text)


def document_token_counts(docs: DataFrame, definition: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every document. A
    null text counts as an empty one; repeated rows are each counted."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, definition).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > limit)
