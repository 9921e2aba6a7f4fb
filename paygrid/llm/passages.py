"""Find benchmark passages in documents with a Wu-Manber search over words.

Every run of ``window`` words of a benchmark item is a search pattern; an item
with fewer words is one pattern. Wu-Manber scans a document from the last word
of a possible occurrence: a table of two-word blocks says how far the scan may
jump, blocks that end a pattern lead to a bucket of patterns keyed by their
first words, and only those are compared word by word.

Words are runs of digits, letters and non-ASCII characters after lower-casing
A-Z; everything else separates words.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Benchmark characters held by one search index; more are searched block by block.
BLOCK_CHARS = 20_000_000

_WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else 32 for b in range(256))

FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a whole text; a null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_WORD_BYTES).split()


class PassageIndex:
    """Shift tables and pattern buckets, one pair per pattern length."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> None:
        owners: dict[tuple[bytes, ...], set[str | None]] = {}
        for name, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[i : i + window]), set()).add(name)
        self.tables: dict[int, tuple[dict, dict]] = {}
        for pattern, names in owners.items():
            length = len(pattern)
            shifts, buckets = self.tables.setdefault(length, ({}, {}))
            width = min(2, length)
            for end in range(width, length + 1):
                block = pattern[end - width : end]
                shifts[block] = min(shifts.get(block, length), length - end)
            buckets.setdefault(pattern[-width:], {}).setdefault(pattern[:width], []).append((pattern, names))

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """(start, end) of each occurrence, and the items they come from."""
        spans, found = [], set()
        for length, (shifts, buckets) in self.tables.items():
            width = min(2, length)
            jump = length - width + 1
            end, last = length, len(words)
            while end <= last:
                block = tuple(words[end - width : end])
                shift = shifts.get(block, jump)
                if shift:
                    end += shift
                    continue
                start = end - length
                for pattern, names in buckets[block].get(tuple(words[start : start + width]), ()):
                    if all(map(bytes.__eq__, pattern, words[start:end])):
                        spans.append((start, end))
                        found |= names
                end += 1
        return spans, found


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined into one."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(a, b) for a, b in merged]


def _searcher(index):
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = []
        for text, old_spans, old_items in zip(texts, spans, items):
            words = words_of(text)
            new_spans, names = index.value.find(words)
            both = merge_spans(new_spans + [(s["start"], s["end"]) for s in old_spans])
            names = {n for n in names if n is not None} | set(old_items)
            rows.append(
                (len(words), sum(b - a for a, b in both), sorted(names), [{"start": a, "end": b} for a, b in both])
            )
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])

    return search


def _blocks(items: DataFrame, item_col: str, text_col: str, block_chars: int):
    """The items as lists of bounded size; an item is never split."""
    named = items.select(F.col(item_col).cast("string").alias("name"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    chars = named.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(1, math.ceil(chars / block_chars))
    for k in range(count):
        yield [tuple(r) for r in named.where(F.pmod(F.xxhash64("name", "text"), F.lit(count)) == k).collect()]


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
    output: str = "passages",
) -> DataFrame:
    """``docs`` with a struct column ``output``: n_words, n_hit (words inside
    any occurrence), items (ids of the items found, sorted as strings) and
    spans (merged, in words, end exclusive).

    Every row of ``docs`` is kept, repeated rows too, and gets its own result.
    Null and empty texts have no words and no hits. Items without words are
    never found; an item without an id marks words but is not listed. An
    existing column named ``output`` is replaced. Items are held in memory in
    blocks of about ``block_chars`` characters, each searched in all documents.
    """
    context = docs.sparkSession.sparkContext
    spans: Column = F.array().cast("array<struct<start: long, end: long>>")
    names: Column = F.array().cast("array<string>")
    for block in _blocks(items, item_col, item_text_col, block_chars):
        search = _searcher(context.broadcast(PassageIndex(block, window)))
        docs = docs.withColumn(output, search(F.col(text_col), spans, names))
        spans, names = F.col(output)["spans"], F.col(output)["items"]
    return docs
