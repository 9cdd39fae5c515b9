"""SentencePiece encoding and decoding of whole text columns.

The encoder walks a text from left to right like a Viterbi decoder: for every boundary it
keeps one backpointer, the last piece of the best segmentation of everything before it.
Only as many boundaries as the longest piece has characters can still influence what
follows, so whenever the paths from all of them run through one earlier boundary, the
pieces before that boundary are final and are handed out. Memory therefore depends on the
longest piece and not on the length of the text.

"Best" is what the model file means by it. For a merge-based (BPE) model a segmentation
is the model's own exactly if every two neighbouring pieces, taken alone, would be merged
into just these two pieces; that local test selects the backpointer.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# No piece joins a character to a space mark after it, so every path meets where a run of
# space marks begins. Most models don't join letters to other characters either.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
LETTER, OTHER = r"[^\W\d_¹²³]", rf"(?!{SPACE})[\W\d_¹²³]"
LETTER_WORDS = re.compile(f"{SPACE}*{LETTER}+|{SPACE}*(?:{OTHER})+|{SPACE}+")
MIXED = re.compile(f"{LETTER}{OTHER}|{OTHER}{LETTER}")
CACHED_WORDS = 400_000
ROWS_AT_ONCE = 500
CACHED_PAIRS = 500_000
CACHED_HEADS = 500_000
SHORT_WORD = 64


def model_bytes(path: str | None = None) -> bytes:
    """Contents of a SentencePiece model file; by default ``piece_bpe_32k.model`` in the
    folder named by TOKENIZER_DIR. They travel to the executors with the task."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return file.read()


class PieceCoder:
    """Encoder and decoder for one merge-based model with byte fallback."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        self.pieces = [self.model.id_to_piece(i) for i in range(size)]
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        if any(self.model.get_score(i) % 1 for i in self.ids.values()):
            raise ValueError("the model weighs its pieces instead of merging them in order (unigram); only merge-based models are supported")
        # A higher score means learnt earlier.
        self.rank = {p: -self.model.get_score(i) for p, i in self.ids.items() if len(p) > 1 and p.strip(SPACE)}
        self.byte_ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = [b"" if self.model.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        for value, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([value])
        self.longest = max(map(len, self.ids), default=1)
        made = self.halves()
        self.usable = {p for p in self.ids if len(p) == 1 or p in made}
        self.marks = [n for n in range(self.longest, 0, -1) if SPACE * n in self.ids]
        self.parts = WORDS if any(map(MIXED.search, self.ids)) else LETTER_WORDS
        self.sizes = [2, 3, 1, *range(4, self.longest + 1)]
        self.pairs: dict[tuple[str, str], bool] = {}
        self.heads: dict[str, str] = {}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # words seen before the last change of caches

    def halves(self) -> dict[str, tuple[str, str]]:
        """The two pieces whose merging completes each piece. Pieces come in the order in
        which the model learnt them, so both halves are known before the whole."""
        self.split: dict[str, tuple[str, str]] = {}
        for piece in sorted(self.rank, key=self.rank.get):
            for at in range(1, len(piece)):
                left, right = piece[:at], piece[at:]
                if (at == 1 or left in self.split) and (len(right) == 1 or right in self.split) and self.fits(left, right, self.rank[piece]):
                    self.split[piece] = left, right
                    break
        return self.split

    def fits(self, left: str, right: str, before: float = np.inf) -> bool:
        """Whether two pieces that stand side by side stay as they are, counting only
        merges learnt earlier than ``before``.

        Undoes the merges that made both pieces, the latest first. If the parts that touch
        could have merged with each other earlier than the merge undone last, the pair
        would never have come about. Of equal merges the left one happens first.
        """
        rank, split = self.rank, self.split
        while True:
            joint = rank.get(left + right)
            if joint is not None and joint < before:
                return False
            a = rank[left] if len(left) > 1 else -1
            b = rank[right] if len(right) > 1 else -1
            if a == b == -1:
                return True
            if a > b:
                before, left = a, split[left][1]
            else:
                before, right = b + 0.5, split[right][0]

    def pair_fits(self, left: str, right: str) -> bool:
        """``fits``, remembered; the first piece of a text always fits."""
        pairs, pair = self.pairs, (left, right)
        found = pairs.get(pair)
        if found is None:
            if len(pairs) >= CACHED_PAIRS:
                pairs.clear()
            found = pairs[pair] = not left or self.fits(left, right)
        return found

    def backpointer(self, head: str) -> str:
        """Last piece of the best segmentation of ``head``. It depends on nothing that follows,
        so all words that begin alike share it; and only boundaries that some piece could
        reach from the end of a word are looked at."""
        found = self.heads.get(head)
        if found is None:
            for size in self.sizes:
                piece = head[-size:]
                if (size == 1 or piece in self.usable) and size <= len(head):
                    rest = head[:-size]
                    if self.pair_fits(self.backpointer(rest) if rest else "", piece):
                        found = piece
                        break
            self.heads[head] = found
        return found

    def short_segments(self, text: str) -> list[str]:
        """Pieces of a text short enough to keep all its backpointers."""
        if len(self.heads) >= CACHED_HEADS:
            self.heads.clear()
        found = []
        while text:
            found.append(self.backpointer(text))
            text = text[:-len(found[-1])]
        return found[::-1]

    def segments(self, text: str):
        """Yield the pieces of ``text``, each as soon as no later character can change it."""
        last, base, usable, longest = {0: ""}, 0, self.usable, self.longest
        for end in range(1, len(text) + 1):
            # Exactly one piece fits at each boundary, so the usual sizes are tried first.
            for size in self.sizes:
                if size > end - base:
                    continue
                piece = text[end - size:end]
                if piece in usable or size == 1:
                    if self.pair_fits(last[end - size], piece):
                        last[end] = piece
                        break
            if end - base >= 8 * longest:
                alive = set(range(end - longest + 1, end + 1))
                while len(alive) > 1:
                    top = max(alive)
                    alive.remove(top)
                    alive.add(top - len(last[top]))
                meeting = alive.pop()
                yield from self.path(last, base, meeting)
                last = {at: piece for at, piece in last.items() if at >= meeting}
                base = meeting
        yield from self.path(last, base, len(text))

    @staticmethod
    def path(last: dict[int, str], start: int, end: int) -> list[str]:
        """Pieces from boundary ``start`` to ``end`` along the backpointers."""
        found = []
        while end > start:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def spaces(self, count: int) -> list[int]:
        """Ids of a run of space marks. Their pieces merge last of all, from the left, so
        the longest comes first."""
        found = []
        for size in self.marks if count else ():
            found += [self.ids[SPACE * size]] * (count // size)
            count %= size
        return found

    def word(self, word: str) -> list[int]:
        """Ids of one word with the space marks before it; characters that the model lacks
        become their UTF-8 bytes."""
        rest = word.lstrip(SPACE)
        count = len(word) - len(rest)
        found, first = [], True
        split = self.short_segments if len(rest) < SHORT_WORD else self.segments
        for piece in split(SPACE[:count] + rest) if rest else ():
            if first and count:
                found = self.spaces(count - (piece != SPACE))
                if piece == SPACE:
                    piece = ""
            first = False
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found += [self.byte_ids[b] for b in piece.encode()]
        return found if rest else self.spaces(count)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        known = self.words.get
        parts = self.parts.findall(self.model.normalize(text))
        ids = list(map(known, parts))
        if None in ids:
            ids = [self.new_word(word) if known is None else known for word, known in zip(parts, ids)]
        return np.frombuffer(b"".join(ids), dtype=np.int32)

    def new_word(self, word: str) -> bytes:
        """Ids of a word, which is then remembered unless it is very long."""
        ids = self.words.get(word) or self.older.get(word)
        if ids is None:
            ids = np.array(self.word(word), dtype=np.int32).tobytes()
        if len(word) <= SHORT_WORD:
            if len(self.words) >= CACHED_WORDS:
                self.older, self.words = self.words, {}
            self.words[word] = ids
        return ids

    def decode(self, ids) -> str:
        """The text that the ids stand for, without the space that encoding puts first."""
        pieces = self.bytes
        return b"".join([pieces[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def coder(model: bytes) -> PieceCoder:
    """One coder for each Python worker."""
    return PieceCoder(model)


def piece_ids(text: Column, model: bytes) -> Column:
    """Ids of each text under ``model``; null for a null text, none for an empty one."""
    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        own = coder(model)
        return pd.Series([None if t is None else own.encode(t) for t in texts], dtype=object)

    return encode(text)


def piece_text(ids: Column, model: bytes) -> Column:
    """Text of each list of ids; null for null."""
    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        own = coder(model)
        return pd.Series([None if x is None else own.decode(x) for x in lists], dtype=object)

    return decode(ids)


def encoded_texts(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts and decode them again: the id, ``n_pieces``, ``piece_ids`` and
    ``restored``, whether the ids give back exactly the text.

    A null text has null ids, no count and is not restored; an empty text has no ids and
    is. Repeated rows stay as they are, and other columns are not looked at. A text that
    itself contains the space mark U+2581 comes back with spaces and so isn't restored.
    """
    def round_trips(batches):
        own = coder(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[at:at + ROWS_AT_ONCE]
                ids = [None if t is None else own.encode(t) for t in part["text"]]
                same = [t is not None and own.decode(x.tolist()) == t for t, x in zip(part["text"], ids)]
                yield part[["id"]].assign(n_pieces=pd.array([None if x is None else len(x) for x in ids], dtype="Int32"), piece_ids=pd.Series(ids, dtype=object, index=part.index), restored=same)

    # A numeric id with nulls would lose digits on the way through pandas.
    kind = docs.schema[id_column].dataType
    named = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    return named.mapInPandas(round_trips, "id string, n_pieces int, piece_ids array<int>, restored boolean").withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_column)
