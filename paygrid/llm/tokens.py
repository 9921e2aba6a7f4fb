"""Count the tokens of texts under a byte-pair vocabulary.

Counting needs no token ids: a text has as many tokens as it has characters,
less one for each merge. Merges are found with a heap of adjacent pairs and a
linked list of the symbols still standing.
"""

from __future__ import annotations

import hashlib
import heapq
import re
import struct
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
LATIN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
#: Counts that a Python worker remembers, for words that come again.
REMEMBERED = 400_000


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        if byte < 128:
            return value, at
        shift += 7


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol-buffer message."""
    at = 0
    while at < len(data):
        key, at = _varint(data, at)
        if key & 7 == 0:
            value, at = _varint(data, at)
        else:
            size, at = _varint(data, at) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], at)
            value = data[at : at + size]
            at += size
        yield key >> 3, value


def read_pieces(model: bytes) -> dict[str, float]:
    """The ordinary pieces of a sentencepiece model, with their scores.

    Only models are accepted whose text rules this module follows: byte-pair
    merges, byte fallback, no normalisation, white space kept and marked, and
    one mark added in front of a text.
    """
    pieces, trainer, rules = {}, {}, {}
    for number, value in fields(model):
        if number == 1:
            piece = dict(fields(value))
            if piece.get(3, 1) == 1:
                pieces[piece[1].decode()] = struct.unpack("<f", piece[2])[0]
        elif number == 2:
            trainer = dict(fields(value))
        elif number == 3:
            rules = dict(fields(value))
    if (trainer.get(3), trainer.get(35)) != (2, 1) or rules.get(2) or (rules.get(3, 1), rules.get(4, 1), rules.get(5, 1)) != (1, 0, 1):
        raise ValueError("the model is not a byte-fallback BPE model without normalisation")
    return pieces


class MergeCounter:
    """Token counts of texts; remembers those of words it has seen."""

    def __init__(self, pieces: dict[str, float]) -> None:
        # Best score first: rank 0 merges before rank 1.
        order = {score: rank for rank, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        self.ranks = {piece: order[score] for piece, score in pieces.items() if len(piece) > 1}
        self.letters = {piece for piece in pieces if len(piece) == 1}
        joined = set().union(*self.ranks) if self.ranks else set()
        if not joined <= self.letters or any(SPACE in p.lstrip(SPACE) for p in self.ranks):
            raise ValueError("pieces hold unknown letters or span a word's end")
        # No merge crosses a word's end, nor a line break that no piece holds.
        apart = "" if "\n" in joined else "\n"
        whole = f"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+" + f"|{apart}" * bool(apart)
        # Nor one between a Latin letter and a mark that no piece puts after one;
        # cutting there lets "word," and "word." share the count of "word".
        followers = {b for piece in self.ranks for a, b in zip(piece, piece[1:]) if re.match(LATIN, a)}
        marks = re.escape("".join(c for c in "!#$%&*,.:;?|" if c not in followers))
        self.words = re.compile(f"{SPACE}*{LATIN}+(?=[{marks}])|{whole}" if marks else whole)
        self.seen: dict[str, int] = {}

    def merged(self, word: str) -> int:
        """Tokens of one run of text: its symbols less its merges."""
        ranks = self.ranks
        symbols: list[str | None] = list(word)
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [
            (rank, i, pair) for i in range(size - 1) if (rank := ranks.get(pair := symbols[i] + symbols[i + 1])) is not None
        ]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            # A pair is stale once either symbol was merged into another.
            if symbols[left] is None or right >= size or symbols[left] + symbols[right] != pair:
                continue
            merges += 1
            symbols[left], symbols[right] = pair, None
            following = after[left] = after[right]
            if following < size:
                before[following] = left
                if (rank := ranks.get(longer := pair + symbols[following])) is not None:
                    heapq.heappush(heap, (rank, left, longer))
            if (previous := before[left]) >= 0 and (rank := ranks.get(longer := symbols[previous] + pair)) is not None:
                heapq.heappush(heap, (rank, previous, longer))
        # A letter without a piece of its own becomes one token per byte.
        strange = "".join(c for c in word if c not in self.letters)
        return size - merges + len(strange.encode("utf-8", "surrogatepass")) - len(strange)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a null or empty text has none."""
        if not text:
            return 0
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        total, seen = 0, self.seen
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
            known = seen.get(word)
            if known is None:
                known = self.merged(word)
                if len(word) < 40:
                    seen[word] = known
            total += known
        return total


#: By model, so that the later tasks of a Python worker know its words.
_COUNTERS: dict[str, MergeCounter] = {}


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text", output: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of each whole text in ``output``.

    Each row gets its count, repeated rows too; null and empty texts count 0.
    An existing column named ``output`` is replaced. ``model_path`` is read
    once, on the driver; its size does not depend on the documents.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    name = hashlib.sha256(model).hexdigest()
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _COUNTERS.get(name)
        if counter is None:
            counter = _COUNTERS[name] = MergeCounter(pieces.value)
        return pd.Series([counter.count(text) for text in texts], dtype="int64")

    return docs.withColumn(output, count(F.col(text_col)))
