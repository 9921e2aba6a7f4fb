"""Encode texts into the pieces of a byte-pair sentencepiece model, and back.

Every piece keeps the bytes of the original text that it stands for, so labels
on a text can be carried over to its pieces, and predictions on pieces back to
the text. A text is first normalised: at each place the longest entry of the
model's character map that matches is replaced, and the source of every
resulting character is recorded.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.llm.tokens import LATIN, SPACE, fields

#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, CHOSEN, UNUSED, BYTE = range(1, 7)
#: Words whose pieces a Python worker remembers; the older half goes when full.
REMEMBERED = 400_000
#: Longer words are merged with a heap, so that their cost stays near linear.
SHORT = 60
NEVER = 1 << 40
#: Rows whose pieces are in memory together.
SLICE = 200
#: What unknown pieces decode to, unless the model says otherwise.
UNKNOWN_TEXT = " ⁇ "


def read_character_map(blob: bytes) -> dict[str, str]:
    """The replacements that a compiled character map holds.

    The map is the size of a double-array trie, the trie, and all replacements,
    each ended by a zero byte. A unit of the trie holds its label in bits 0-7,
    whether a value follows in bit 8, and above it the offset of its children
    (times 256 if bit 9 is set); a value has bit 31 set.
    """
    if not blob:
        return {}
    size = struct.unpack_from("<I", blob)[0]
    units = np.frombuffer(blob, "<u4", size // 4, 4).astype(np.int64)
    texts = blob[4 + size :]
    labels = np.arange(1, 256)

    def children(place: int, unit: int) -> int:
        return place ^ (unit >> 10 << (8 if unit & 512 else 0))

    found, open_nodes = {}, [(b"", children(0, int(units[0])))]
    while open_nodes:
        prefix, base = open_nodes.pop()
        inside = labels[(base ^ labels) < len(units)]
        for label in inside[units[base ^ inside] & (1 << 31 | 255) == inside].tolist():
            unit = int(units[base ^ label])
            key, below = prefix + bytes([label]), children(base ^ label, unit)
            if unit & 256:
                start = int(units[below]) & (1 << 31) - 1
                found[key.decode()] = texts[start : texts.index(b"\0", start)].decode()
            open_nodes.append((key, below))
    return found


class PieceModel:
    """Encodes and decodes single texts as the model's own library does."""

    def __init__(self, model: bytes) -> None:
        rows, trainer, rules = [], {}, {}
        for number, value in fields(model):
            if number == 1:
                piece = dict(fields(value))
                rows.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(fields(value))
            elif number == 3:
                rules = dict(fields(value))
            elif number == 5 and dict(fields(value)).get(2):
                raise ValueError("models that replace characters after decoding are not supported")
        if trainer.get(3) != 2 or trainer.get(24) or not rules.get(5, 1) or any(kind == UNUSED for *_, kind in rows):
            raise ValueError("only byte-pair models with marked spaces, all pieces in use, are supported")
        self.add_mark, self.squeeze = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        unknown_text = trainer.get(44, UNKNOWN_TEXT.encode())

        self.ids = {piece: i for i, (piece, _, kind) in enumerate(rows) if kind in (NORMAL, CHOSEN)}
        self.bytes = {int(piece[1:-1], 16): i for i, (piece, _, kind) in enumerate(rows) if kind == BYTE}
        self.unknown = next(i for i, (*_, kind) in enumerate(rows) if kind == UNKNOWN)
        self.kinds = [kind for *_, kind in rows]
        self.decoded = [piece.replace(SPACE, " ").encode() for piece, *_ in rows]
        for i, kind in enumerate(self.kinds):
            if kind in (CONTROL, UNKNOWN):
                self.decoded[i] = unknown_text if kind == UNKNOWN else b""
        for byte, i in self.bytes.items():
            self.decoded[i] = bytes([byte])

        # Best score first: the pair of rank 0 is merged before that of rank 1.
        scores = {score: rank for rank, score in enumerate(sorted({s for _, s, _ in rows}, reverse=True))}
        self.ranks = {piece: scores[score] for piece, score, kind in rows if len(piece) > 1 and kind in (NORMAL, CHOSEN)}
        # Chosen pieces stand wherever their text does and are never merged.
        chosen = sorted((p for p, _, kind in rows if kind == CHOSEN), key=len, reverse=True)
        self.chosen = re.compile("(" + "|".join(map(re.escape, chosen)) + ")") if chosen else None
        self.words = self._word_pattern()
        self.seen: dict[str, bytes] = {}

        self.map = read_character_map(rules.get(2, b""))
        keys = {key for key in self.map if self.map[key] != key}
        self.longest = max(map(len, keys), default=0)
        single, pairs = {k for k in keys if len(k) == 1}, {k[:2] for k in keys if len(k) > 1}
        tests = [f"[{re.escape(''.join(sorted(p[0] for p in pairs)))}](?=[{re.escape(''.join(sorted({p[1] for p in pairs})))}])"] if pairs else []
        tests += [f"[{re.escape(''.join(sorted(single)))}]"] if single else []
        #: Places where an entry of the map may begin, or a chosen piece stands.
        self.places = re.compile("|".join([f"(?P<chosen>{self.chosen.pattern})"] * bool(chosen) + tests)) if tests else None

    def _word_pattern(self) -> re.Pattern:
        """Runs of text that no merge leaves, as far as the vocabulary allows."""
        inner = {(a, b) for piece in self.ranks for a, b in zip(piece, piece[1:])}
        if any(b == SPACE != a for a, b in inner):
            return re.compile(r"(?s).+")
        joined = {c for pair in inner for c in pair}
        alone = "" if "\n" in joined else "\n"
        run = f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + f"|{alone}" * bool(alone)
        after_letters = {b for a, b in inner if re.match(LATIN, a)}
        marks = re.escape("".join(c for c in "!#$%&*,.:;?|" if c not in after_letters))
        return re.compile(f"{SPACE}*{LATIN}++(?![^{SPACE}{alone}{marks}])|{run}")

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The text that the pieces spell, and the byte of ``text`` at which each
        of its characters begins, with one more entry for the end."""
        if text.isascii():
            offsets = np.arange(len(text) + 1)
        else:
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
            offsets = np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])
        if self.places:
            text, source = self._replace(text)
            offsets = offsets[source]
        text = text.replace(" ", SPACE)
        if self.squeeze and text:
            spaces = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") == ord(SPACE)
            kept = np.flatnonzero(~spaces | ~np.concatenate([[True], spaces[:-1]]))
            if len(kept) and spaces[kept[-1]]:
                end, kept = kept[-1], kept[:-1]
            else:
                end = len(text)
            text, offsets = "".join([text[i] for i in kept]), offsets[np.append(kept, end)]
        if self.add_mark and text:
            text, offsets = SPACE + text, np.concatenate([offsets[:1], offsets])
        return text, offsets

    def _replace(self, text: str) -> tuple[str, np.ndarray]:
        """``text`` after the character map, and the source of each character."""
        parts, source, done, at = [], [], 0, 0
        while found := self.places.search(text, at):
            start = found.start()
            if self.chosen and found["chosen"]:
                at = found.end()
                continue
            size = next((n for n in range(min(self.longest, len(text) - start), 0, -1) if text[start : start + n] in self.map), 0)
            at = start + max(1, size)
            if size:
                new = self.map[text[start:at]]
                parts += [text[done:start], new]
                source += [np.arange(done, start), np.full(len(new), start)]
                done = at
        return "".join([*parts, text[done:]]), np.concatenate([*source, np.arange(done, len(text) + 1)])

    def merge(self, word: str) -> list[str]:
        """The pieces of one word: the best pair is merged until none is left."""
        ranks, parts = self.ranks, list(word)
        if len(parts) > SHORT:
            return self._merge_long(parts)
        pairs = [ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while pairs and (best := min(pairs)) < NEVER:
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NEVER)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], NEVER)
        return parts

    def _merge_long(self, parts: list[str]) -> list[str]:
        ranks, last = self.ranks, len(parts)
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        heap = [(ranks[a + b], i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        heapq.heapify(heap)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            if right == last or not parts[left] or parts[left] + parts[right] != pair:
                continue
            parts[left], parts[right], after[left] = pair, "", after[right]
            if after[left] < last:
                before[after[left]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b < last and (longer := parts[a] + parts[b]) in ranks:
                    heapq.heappush(heap, (ranks[longer], a, longer))
        return [part for part in parts if part]

    def _numbered(self, pieces: list[str]) -> bytes:
        """The id of each piece and the characters that end in it, as int32."""
        out = []
        for piece in pieces:
            if (i := self.ids.get(piece)) is not None:
                out += i, len(piece)
            elif self.bytes:
                *first, end = piece.encode("utf-8", "surrogatepass")
                for byte in first:
                    out += self.bytes[byte], 0
                out += self.bytes[end], 1
            else:
                out += self.unknown, len(piece)
        return array("i", out).tobytes()

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the first byte and the end of each piece in ``text``.

        A character spelled in single bytes belongs to the last of them; the
        others have empty spans.
        """
        spelled, offsets = self.normalize(text or "")
        if len(self.seen) > REMEMBERED:
            self.seen = dict(list(self.seen.items())[REMEMBERED // 2 :])
        seen, found = self.seen, []
        for k, part in enumerate(self.chosen.split(spelled) if self.chosen else [spelled]):
            if k % 2:
                found.append(self._numbered([part]))
                continue
            for word in self.words.findall(part):
                numbered = seen.get(word)
                if numbered is None:
                    numbered = self._numbered(self.merge(word))
                    if len(word) <= SHORT:
                        seen[word] = numbered
                found.append(numbered)
        ids, sizes = np.frombuffer(b"".join(found), "i4").reshape(-1, 2).T
        if not self.bytes and len(ids):
            # Neighbouring unknown characters are one piece.
            first = np.flatnonzero((ids != self.unknown) | np.concatenate([[True], ids[:-1] != self.unknown]))
            ids, sizes = ids[first], np.add.reduceat(sizes, first)
        ends = np.cumsum(sizes)
        return ids, offsets[ends - sizes], offsets[ends]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are no character become U+FFFD each."""
        start, first = 0, b""
        if self.add_mark or self.squeeze:
            # The mark before the first word is no part of the text.
            while start < len(ids) and not first:
                i = ids[start]
                first, start = self.decoded[i], start + 1
                if self.kinds[i] in (NORMAL, CHOSEN) and first[:1] == b" ":
                    first = first[1:]
                    if not self.squeeze:
                        break
        return b"".join([first, *map(self.decoded.__getitem__, ids[start:])]).decode("utf-8", "each-byte")


codecs.register_error("each-byte", lambda error: ("�", error.start + 1))

#: By model, so that the later tasks of a Python worker know its words.
_MODELS: dict[str, PieceModel] = {}


def _shared(docs: DataFrame, model_path: str):
    """A function that gives the model inside tasks; the file is read once, on
    the driver, and its size doesn't depend on the documents."""
    with open(model_path, "rb") as file:
        content = file.read()
    PieceModel(content)
    name, sent = hashlib.sha256(content).hexdigest(), docs.sparkSession.sparkContext.broadcast(content)

    def load() -> PieceModel:
        if name not in _MODELS:
            _MODELS[name] = PieceModel(sent.value)
        return _MODELS[name]

    return load


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A few hundred rows at a time, so that the pieces of long texts fit in memory."""
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            yield batch.slice(start, SLICE)


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", output: str = "pieces") -> DataFrame:
    """``docs`` with the pieces of each whole text: a struct of the arrays ids,
    starts and ends, the last two in bytes of the UTF-8 text.

    Null and empty texts have no pieces. Repeated rows are each encoded. An
    existing column named ``output`` is replaced.
    """
    model = _shared(docs, model_path)

    @F.arrow_udf("ids array<int>, starts array<int>, ends array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _slices(batches):
            encoded = [model().encode(text) for text in texts.to_pylist()]
            stops = np.cumsum([0, *(len(ids) for ids, *_ in encoded)]).astype("int32")
            flat = [np.concatenate(column).astype("int32") for column in zip(*encoded)]
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(stops, x) for x in flat], ["ids", "starts", "ends"])

    return docs.withColumn(output, encode(F.col(text_col)))


def decode_pieces(docs: DataFrame, model_path: str, ids_col: str, output: str = "decoded") -> DataFrame:
    """``docs`` with the text of each array of ids; null ids give an empty text.

    An existing column named ``output`` is replaced.
    """
    model = _shared(docs, model_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _slices(batches):
            # Values of null rows are left out by flatten().
            sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
            flat, stops = ids.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes)
            yield pa.array([model().decode(flat[b - n : b].tolist()) for b, n in zip(stops, sizes)], pa.string())

    return docs.withColumn(output, decode(F.col(ids_col)))
