"""Pieces compared with the model's own library, spans and decoding included."""

import os
import struct

import pytest
import sentencepiece
from pyspark.sql import functions as F

from paygrid.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces

# Invented texts that are hard to spell in pieces.
TEXTS = [
    "", " ", "  two  spaces ", "▁marks ▁", "héllo 🜁 a", "\n\n\ta\r\n", "<s>hi</s><unk><0x0A>", "a" * 5000, "x y " * 3000,
    "日本語🙂🙂", "\x00a", "１ﬁ Á 　 ﷺ x  y  ", "​ a", "ＡＢＣ", "[X] he[XY]llo [X", "ﬁ[X]Ａ", "Å hell",
]


def varint(n: int) -> bytes:
    return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)


def field(number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def small_model(bytes_too: bool, squeeze: bool) -> bytes:
    """A model with a compiled character map, chosen pieces and a few merges."""
    rows = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), ("[X]", 0.0, 4), ("[XY]", 0.0, 4)]
    rows += [(f"<0x{i:02X}>", 0.0, 6) for i in range(256)] if bytes_too else []
    merged = ["he", "ll", "hell", "▁he", "fi", "▁▁", "▁", *"helofixabcABCé1"]
    rows += [(piece, -float(rank), 1) for rank, piece in enumerate(merged)]
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    pieces = b"".join(field(1, field(1, p.encode()) + field(2, score) + field(3, kind)) for p, score, kind in rows)
    return pieces + field(2, field(3, 2) + field(35, int(bytes_too))) + field(3, rules + field(4, int(squeeze)) + field(5, 1))


def same(model: PieceModel, library: sentencepiece.SentencePieceProcessor, text: str) -> None:
    ids, starts, ends = (x.tolist() for x in model.encode(text))
    expected = library.encode(text, return_type="proto").pieces
    assert list(zip(ids, starts, ends)) == [(p.id, p.begin, p.end) for p in expected], text
    assert model.decode(ids) == library.decode(ids)


@pytest.mark.parametrize("bytes_too", [False, True])
@pytest.mark.parametrize("squeeze", [False, True])
def test_character_map_and_chosen_pieces(bytes_too, squeeze):
    content = small_model(bytes_too, squeeze)
    model, library = PieceModel(content), sentencepiece.SentencePieceProcessor(model_proto=content)
    for text in TEXTS:
        same(model, library, text)


def test_broken_bytes_decode_one_by_one():
    content = small_model(True, False)
    model, library = PieceModel(content), sentencepiece.SentencePieceProcessor(model_proto=content)
    for spelled in ("e29c", "e29c41", "80ff", "f09f9982e2"):
        ids = [model.bytes[b] for b in bytes.fromhex(spelled)]
        assert model.decode(ids) == library.decode(ids)


def test_table_of_texts(spark, data_root):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    real = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    texts = [None, *TEXTS, *real, *TEXTS]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = encode_pieces(docs, path)
    rows = decode_pieces(encoded.withColumn("numbers", F.col("pieces.ids")), path, "numbers").orderBy("doc_id").collect()
    assert len(rows) == len(texts) and {r.ids for r in rows} == {"kept"}
    for row, text in zip(rows, texts):
        ids = library.encode(text or "")
        assert row.numbers == ids and row.decoded == library.decode(ids)
        whole = (text or "").encode()
        assert b"".join(whole[a:b] for a, b in zip(row.pieces.starts, row.pieces.ends)) == whole


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_pieces(docs, path).count() == 0
