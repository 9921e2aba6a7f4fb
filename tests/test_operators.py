"""Table operators on small rows built here, including odd rows (nulls,
repeated keys, case and spacing variants)."""

import datetime as dt
import difflib
import random

from pyspark.sql import functions as F

from paygrid.operators.dedup import first_seen, identity_novelty, latest_per_key
from paygrid.operators.market import experience_histogram, trimmed_market_mean
from paygrid.operators.components import connected_components
from paygrid.operators.names import best_matches, near_duplicate_names

RAW = "ingest_seq bigint, batch_id bigint, job_title string, company string, location string, salary string"


def test_first_seen_ignores_case_but_not_spacing(spark):
    rows = [
        (1, 0, "Data Analyst", "Acme", "Pune", "10 LPA"),
        (2, 1, "DATA ANALYST", "acme", "PUNE", "12 LPA"),   # same identity, later
        (3, 0, "Data Analyst ", "Acme", "Pune", None),       # trailing space: new identity
        (4, 2, None, "Acme", "Pune", None),
        (5, 1, None, "ACME", "pune", None),                  # nulls equal each other
        (6, 1, "x", None, None, None),
    ]
    df = spark.createDataFrame(rows, RAW)
    kept = sorted(r.ingest_seq for r in first_seen(df).collect())
    assert kept == [1, 3, 5, 6]


def test_latest_per_key_null_dates_equal(spark):
    rows = [(1, 0, "A", "C", "X", None, 1.0), (2, 1, "A", "C", "X", None, 2.0),
            (3, 1, "a", "C", "X", None, 3.0), (4, 0, "A", "C", "X", dt.date(2026, 1, 1), 4.0)]
    df = spark.createDataFrame(rows, "ingest_seq bigint, batch_id bigint, job_title string, company string, "
                                     "city string, date_posted date, salary_lpa double")
    kept = sorted(r.ingest_seq for r in latest_per_key(df).collect())
    assert kept == [2, 3, 4]


def test_identity_novelty_counts_add_up(spark):
    rows = [(1, 0, "A", "C", "X", None), (2, 0, "a", "c", "x", None), (3, 1, "A", "C", "X", None),
            (4, 1, "B", "C", "X", None)]
    out = {r.batch_id: r for r in identity_novelty(spark.createDataFrame(rows, RAW)).collect()}
    assert (out[0].new_rows, out[0].repeat_in_batch, out[0].repeat_of_history) == (1, 1, 0)
    assert (out[1].new_rows, out[1].repeat_in_batch, out[1].repeat_of_history) == (1, 0, 1)


def test_experience_histogram_bands(spark):
    df = spark.createDataFrame([(y,) for y in [0.0, 1.0, 3.0, 5.0, 8.0, 40.0, None]], "experience_years double")
    assert [r.n for r in experience_histogram(df).collect()] == [1, 1, 1, 1, 2]


def test_trimmed_market_mean_small_and_fence(spark):
    few = spark.createDataFrame([(5.0,)] * 5, "salary_lpa double")
    r = trimmed_market_mean(few).first()
    assert (r.market_mean, r.trimmed_rows) == (6.0, None)
    vals = [0.5, 1.0, 2.0, 4.0, 10.0, 200.0]
    r = trimmed_market_mean(spark.createDataFrame([(v,) for v in vals], "salary_lpa double")).first()
    # Quartiles of [1, 2, 4, 10, 200] are 2 and 10; fence 10 + 3 x 8 = 34.
    assert r.fence == 34.0 and r.trimmed_rows == 4 and r.market_mean == round((1 + 2 + 4 + 10) / 4, 2)


def _brute_best(unseen, known, threshold=0.85):
    out = {}
    for v in unseen:
        best = None
        for k in known:
            s = difflib.SequenceMatcher(None, k, v, autojunk=False).ratio()
            if s >= threshold and (best is None or (s, k) > best):
                best = (s, k)
        out[v] = best[1] if best else None
    return out


def test_fuzzy_matches_equal_brute_force(spark):
    rng = random.Random(7)
    alphabet = "abcdeHyd .LtInfosy"
    known = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(3, 14))) for _ in range(150)})
    unseen = [k[:-1] + rng.choice(alphabet) for k in known[:60]] + ["Hyderbaad", "Infosys Ltd."]
    known += ["Hyderabad", "Infosys Ltd"]
    unseen = sorted(set(unseen) - set(known))
    kdf = spark.createDataFrame([(k,) for k in known], "name string")
    udf = spark.createDataFrame([(u,) for u in unseen], "name string")
    got = {r.value: r.match for r in best_matches(udf, kdf).collect()}
    assert got == _brute_best(unseen, known)
    assert got["Hyderbaad"] == "Hyderabad" and got["Infosys Ltd."] == "Infosys Ltd"


def test_near_duplicates_and_clusters(spark):
    names = ["Linri Software", "Linri Software.", "LINRI SOFTWARE", "Acme Labs", "Acme Labz", "Acme Labzz", "Zeta"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    pairs = {(r.name_a, r.name_b) for r in near_duplicate_names(df).collect()}
    brute = {(a, b) for a in names for b in names if a < b
             and difflib.SequenceMatcher(None, a, b, autojunk=False).ratio() >= 0.85}
    assert pairs == brute
    edges = spark.createDataFrame(sorted(pairs), "src string, dst string")
    labels = {r.v: r.label for r in connected_components(edges).collect()}
    assert labels["Acme Labzz"] == "Acme Labs" and labels["Linri Software."] == "Linri Software"


def test_random_names_match_brute_force(spark):
    draw = random.Random(5)
    names = {"".join(draw.choice("abc ") for _ in range(draw.randint(1, 16))) for _ in range(220)}
    for name in sorted(names)[:120]:
        at = draw.randrange(len(name))
        names.add(name[:at] + draw.choice("abc") + name[at + draw.randint(0, 1):])
    df = spark.createDataFrame([(n,) for n in sorted(names)], "name string")
    for threshold in (0.6, 0.85):
        pairs = {(r.name_a, r.name_b) for r in near_duplicate_names(df, threshold).collect()}
        brute = {(a, b) for a in names for b in names if a < b
                 and difflib.SequenceMatcher(None, a, b, autojunk=False).ratio() >= threshold}
        assert pairs == brute


def test_long_chains_end_in_one_component(spark):
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(150)] + [("y", "z")], "src string, dst string")
    labels = {r.v: r.label for r in connected_components(edges).collect()}
    assert len(labels) == 153
    assert set(labels.values()) == {"n0000", "y"}
