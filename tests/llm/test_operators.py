"""Corpus operators on small tables with odd rows. All texts, names and
credentials here are made up for the tests."""

import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paygrid.llm import licenses, line_rules, near_duplicates, packing, passages, queries, secrets, tokens, toxicity, warc
from paygrid.llm.quality import fit_quality

WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id long, text string, source string, n_words long"


def _text(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _docs(spark, texts):
    """Rows of documents with a column that clashes with result names."""
    return spark.createDataFrame([(i, t, f"host{(i or 0) % 3}", -1) for i, t in texts], DOCS)


def test_passages_match_a_direct_search(spark):
    items = [(1, _text(1, 25)), (2, "Only four words, here"), (3, None), (None, _text(5, 12))]
    texts = [
        (1, _text(7) + " " + " ".join(_text(1, 25).upper().split()[3:14]) + "! " + _text(8)),
        (2, "only FOUR words here"), (3, None), (4, ""), (5, _text(9)), (5, _text(9)), (None, _text(5, 12)), (6, "x" * 200_000),
    ]
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = []
    for doc, text in texts:
        words, hit, found = passages.words_of(text), set(), set()
        for item, passage in items:
            pattern = passages.words_of(passage)
            width = min(10, len(pattern))
            for i in range(len(pattern) - width + 1 if width else 0):
                for k in range(len(words) - width + 1):
                    if words[k : k + width] == pattern[i : i + width]:
                        hit.update(range(k, k + width))
                        found |= {str(item)} - {"None"}
        expected.append((str(doc), len(words), len(hit), sorted(found)))
    for block_chars in (10**6, 120):  # one block, and several
        got = passages.find_passages(_docs(spark, texts), table, block_chars=block_chars).collect()
        assert sorted((str(r.doc_id), r.passages.n_words, r.passages.n_hit, r.passages["items"]) for r in got) == sorted(expected)


def test_line_rules_reject_repetition_and_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(line_rules, "LINE_DOCS", 3)
    banner = " ".join(WORDS[:55])
    texts = [(i, f"{banner}\nown line {chr(97 + i)}") for i in range(0, 15, 3)] + [(20, _text(99)), (21, "a b c " * 40), (22, None), (23, "one\ntwo\none\n\n")]
    got = {r.doc_id: r for r in line_rules.apply_rules(_docs(spark, texts)).collect()}
    assert [got[i].kept for i in (0, 20, 21, 22)] == [False, True, False, False]
    assert (got[0].base_failed, got[0].n_boilerplate, got[21].n_repeat_words, got[23].n_dup_lines) == (False, 55, 120, 1)


def test_boilerplate_does_not_depend_on_the_size_of_a_host(spark):
    banner = " ".join(WORDS[:55])
    rows = [(i, f"{banner}\nown line {chr(97 + i)}", host, 0) for host in ("small", "large") for i in range(25)]
    rows += [(i, _text(i, 5), "large", 0) for i in range(100, 3100)]
    got = line_rules.apply_rules(spark.createDataFrame(rows, DOCS)).where("doc_id < 100").collect()
    assert len(got) == 50 and all(r.n_boilerplate == 55 and not r.kept for r in got)


def test_boilerplate_lines_are_removed_from_texts(spark, monkeypatch):
    monkeypatch.setattr(line_rules, "LINE_DOCS", 3)
    own = {i: _text(i).translate(str.maketrans("0123456789", "abcdefghij")) for i in (*range(0, 15, 3), 16)}
    texts = [(i, f"Page {i} of\t90\n{own[i]}\n\nSHARE this\n  last {own[i]}\nshare  this ") for i in range(0, 15, 3)]
    other = [(16, f"Page 1 of 90\n{own[16]}"), (18, None)]  # another host, and no text
    got = {r.doc_id: r for r in line_rules.apply_rules(_docs(spark, [*texts, texts[0], *other])).collect()}
    for i, _ in texts:
        assert (got[i].clean_text, got[i].n_boilerplate) == (f"{own[i]}\n\n  last {own[i]}", 8)
    assert (got[16].clean_text, got[18].clean_text) == (other[0][1], "")


def test_secrets_tell_live_values_from_copied_ones(spark):
    live, copied = "q7Rt2LmX9zKp4WvB8sNd", "Zx81Qw72Er63Ty54Ui45"
    texts = [(0, f"é password = hunter2hunter and {live}"), (4, None), (5, "")] + [(i, f"see {copied} here") for i in range(10, 14)]
    docs = _docs(spark, texts)
    got = {r.doc_id: [(s.start, secrets.KINDS[s.kind], s.end) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert got[0] == [(2, "assign", 26), (31, "suspect", 51)] and got[4] == got[5] == got[10] == []
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked[0] == "é <SECRET> and <SECRET>" and masked[10] == texts[3][1] and masked[4] is None


def test_long_texts_full_of_finds_take_linear_time():
    # Made-up hashes and keys, alternating over several megabytes.
    text = "0123456789abcdef01234567 Zk3Lq8Vt1Xw5Rb7Nc9Yd2 " * 100_000
    start = time.process_time()
    assert len(secrets.find_candidates(text)) == 200_000
    assert time.process_time() - start < 60


def test_copies_of_a_text_keep_its_secrets_live(spark):
    rows = [(i, "key q7Rt2LmX9zKp4WvB8sNd", "host", 0) for i in range(25)]  # a made-up credential
    got = secrets.find_secrets(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == 25 and all([(s.n_repositories, s.live) for s in r.secrets] == [(1, True)] for r in got)


def test_sequences_are_packed_by_tokens(spark, tmp_path):
    texts = [(1, "unbroken" * 3000), (2, _text(1, 500)), (3, None)]
    _docs(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    expected = sum(r.n_tokens for r in queries.document_tokens(spark, str(tmp_path)).collect())
    assert expected > 4096
    for bins in (queries.packed_sequences(spark, str(tmp_path)), corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))):
        assert sum(b.used for b in bins.collect()) == expected


def test_packing_keeps_every_piece(spark):
    rows = [(i % 40 if i else None, n) for i, n in enumerate([0, None, 9000, 4096, 1] + [random.Random(3).randint(1, 900) for _ in range(300)])]
    bins = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, length long"), "length", shard_docs=100).collect()
    assert all(sum(p.length for p in b.pieces) == b.used <= b.capacity for b in bins)
    assert sum(b.used for b in bins) == sum(n or 0 for _, n in rows)
    assert {d for b in bins for d in b.doc_ids} == {d for d, _ in rows}
    assert packing.pack([300, 200, 10])[0][0] == 512


def test_merges_follow_rank_order(spark):
    pieces = {p: float(-i) for i, p in enumerate(["ab", "bc", "abc", "a", "b", "c", "▁", "▁a"])}
    counter = tokens.MergeCounter(pieces)
    # "▁ a b c a b c é": ab merges first, then abc; é has no piece and takes two bytes.
    assert counter.count("abcabcé") == 5 and counter.count("") == counter.count(None) == 0


def test_near_duplicates_match_brute_force(spark):
    base = _text(1, 80).split()
    texts = [(i, " ".join(base[:k] + [f"new{i}"] + base[k + 1 :])) for i, k in enumerate([3, 3, 40, 76, 20])]
    texts += [(10, _text(2)), (11, _text(2).upper()), (12, None), (13, " "), (14, "a b"), (15, "A  b"), (15, "A  b")]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [(i, shingles(t)) for i, t in texts]
    group = {i: i for i, _ in texts}
    for _ in texts:
        for i, a in sets:
            for k, b in sets:
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[k] = min(group[i], group[k])
    docs = _docs(spark, texts)
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(texts) and {r.doc_id: r.component_id for r in got} == group
    kept = [r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(kept) == sorted(set(group.values()))


def test_near_duplicates_link_every_pair_of_a_long_template(spark):
    template = " ".join(f"t{i}" for i in range(170))
    texts = [
        (2 * k + h, " ".join([template, *(f"p{k}x{i}" for i in range(7)), *(f"o{k}y{h}z{i}" for i in range(24))]))
        for k in range(400) for h in (0, 1)
    ]
    got = near_duplicates.near_duplicates(_docs(spark, texts)).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in got)


def test_license_templates(spark):
    texts = [(1, "Released under the MIT License."), (2, "licensed under CC BY-NC 4.0"), (3, "licensed under a tree"), (4, None)]
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(_docs(spark, texts)).collect()}
    assert [got[i].labels for i in (1, 2, 3, 4)] == [["mit", "mit-notice"], ["cc-by"], [], []]
    assert (got[1].n_base, got[1].first_word, got[4].first_word, got[4].score) == (1, 3, None, 0.0)


def test_archives_round_trip_and_survive_damage(spark, tmp_path):
    long = "é" * 600
    pages = [(1, "http://a/\r\nX: y", long), (2, None, long), (3, "http://b", None), (None, "http://c", "x")]
    path = str(tmp_path / "archive")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_warc(spark, path).collect()}
    assert got == {1: ("revisit", 2, 1200), 2: ("response", None, 1200), 3: ("response", None, 0), None: ("response", None, 1)}
    records = [warc.build_record(i, "u", b"body%d" % i * 50, None, False, "2020-01-01T00:00:00Z") for i in range(3)]
    broken = bytearray(b"".join(records))
    broken[len(records[0]) + 60] ^= 255  # damages the second record
    found = list(warc.salvage(bytes(broken)))
    assert [f[2] is None for f in found] == [False, True, False] and found[1][:2] == (len(records[0]), len(records[1]))


def test_quality_and_toxicity_models_on_held_out_rows(spark):
    import numpy as np

    random_rows = np.random.default_rng(1)
    good, bad = random_rows.normal(2, 1, (900, 4)), random_rows.normal(-2, 1, (150, 4))
    model, prior = fit_quality(good[:400], np.concatenate((good[400:800], bad[:100])))
    assert prior == pytest.approx(0.8, abs=0.1) and model.score(good[800:]).mean() > 0.9 > 0.2 > model.score(bad[100:]).mean()
    rows = [(i, _text(i) + (" blargh snarkle" if i % 4 == 0 else "") + " " + _text(-i), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows[:300], "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(spark.createDataFrame(rows[300:] + [(999, None, 0)], labelled.schema), toxicity.train_toxicity(labelled)).collect()
    assert sum((r.toxicity >= 0.5) == r.toxic for r in scored) >= 0.95 * len(scored)


def test_empty_tables(spark):
    none = _docs(spark, []).select(F.col("doc_id"), "text", "source")
    items = spark.createDataFrame([], "item_id long, text string")
    assert passages.find_passages(none, items).count() == 0
    for job in (line_rules.apply_rules, secrets.find_secrets, secrets.mask_secrets, near_duplicates.near_duplicates, licenses.find_licenses):
        assert job(none).count() == 0
    assert packing.pack_documents(none.withColumn("n", F.lit(1)), "n").count() == 0
