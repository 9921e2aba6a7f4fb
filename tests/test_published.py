"""Merges into filled tables, compared with applying the batches one by one."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from paygrid.operators.published import MONTH, PublishedTables, merge_batches, replace_months
from paygrid.plans.refresh import HISTORY, LISTINGS, refresh_all, upsert_backlog
from paygrid.session import new_work_dir
from paygrid.sources.listing_files import read_listing_files

SCHEMA = "ingest_seq long, batch_id long, job_title string, company string, city string, date_posted date, salary_lpa double"
JANUARY, MARCH = dt.date(2026, 1, 5), dt.date(2026, 3, 7)
ROWS = [
    (1, 0, "A", "C", "X", JANUARY, 1.0), (2, 0, "B", None, "X", None, 2.0), (3, 1, "A", "C", "X", JANUARY, 3.0),
    (4, 1, "C", "C", "X", MARCH, 4.0), (5, 2, "B", None, "X", None, 5.0), (6, 100, "A", "C", "X", JANUARY, 6.0),
    (7, 100, "A", "C", "X", JANUARY, 7.0), (8, 120, "a", "C", "X", JANUARY, 8.0),
]


@pytest.fixture
def tables(spark):
    return PublishedTables(spark, new_work_dir(spark, "test-tables"))


def stored(tables):
    return sorted(tuple(row) for row in tables.read(LISTINGS).select("job_title", "ingest_seq").collect())


def test_backlog_equals_batch_by_batch(spark, tables):
    expected, kept = [], {}
    for batch in sorted({row[1] for row in ROWS}):
        rows = {row[2:6]: row[0] for row in ROWS if row[1] == batch}
        known = len(rows.keys() & kept.keys())
        kept |= rows
        expected.append((batch, len(rows) - known, known, len(kept)))
    clean = spark.createDataFrame(ROWS, SCHEMA)
    assert [tuple(row) for row in upsert_backlog(tables, clean).collect()] == expected
    assert stored(tables) == sorted((key[0], seq) for key, seq in kept.items())
    version = tables.version()
    assert merge_batches(tables, LISTINGS, clean).count() == 0
    assert tables.version() == version


def test_only_touched_months_are_rewritten_and_columns_added(spark, tables):
    merge_batches(tables, LISTINGS, spark.createDataFrame(ROWS[:5], SCHEMA))
    before = tables.version()[1]["tables"][LISTINGS]["parts"]
    late = spark.createDataFrame([(9, 3, "D", "C", "X", MARCH, 1.0, "4.5")], f"{SCHEMA}, rating string")
    (report,) = merge_batches(tables, LISTINGS, late).collect()
    assert tuple(report) == ("3", 1, 0, 4)
    after = tables.version()[1]["tables"][LISTINGS]["parts"]
    assert {month for month in after if after[month] != before.get(month)} == {"2026-03"}
    assert {row.job_title: row.rating for row in tables.read(LISTINGS).collect()} == {"A": None, "B": None, "C": None, "D": "4.5"}

    replace_months(tables, LISTINGS, spark.createDataFrame([ROWS[0], (10, 4, "E", "C", "X", MARCH, 1.0)], SCHEMA), ["2026-03"])
    assert stored(tables) == [("A", 3), ("B", 5), ("E", 10)]
    assert tables.version()[1]["tables"][LISTINGS]["parts"]["2026-01"] == before["2026-01"]
    assert "rating" in tables.read(LISTINGS).columns and MONTH not in tables.read(LISTINGS).columns


def test_unfinished_changes_are_not_seen(spark, tables):
    merge_batches(tables, LISTINGS, spark.createDataFrame(ROWS[:2], SCHEMA))
    tables.write_months(spark.createDataFrame(ROWS, SCHEMA))
    # A version whose record was cut off: its folder lacks the mark of success.
    folder = Path(tables.root) / "versions" / f"{2:010d}"
    folder.mkdir()
    (folder / "part-0").write_text("{")
    assert stored(tables) == [("A", 1), ("B", 2)]
    merge_batches(tables, LISTINGS, spark.createDataFrame(ROWS[2:3], SCHEMA))
    assert stored(tables) == [("A", 3), ("B", 2)]


POSTING = """
    origin string, seq long, position int, batch_id long, _origin_rank int, job_title string, company string, location string,
    experience string, salary string, salary_min string, salary_max string, salary_is_predicted string, skills string,
    date_posted string, description string
"""


def posting(origin, seq, batch, title, salary="10 LPA"):
    rank = ["listing", "board"].index(origin) + 1
    return (origin, seq, 0, batch, rank, title, "Acme", "Pune", "3 yrs", salary, None, None, "0", "SQL", "2026-01-05", None)


def test_refresh_publishes_all_tables_or_none(spark, tables):
    first = [posting("listing", 1, 0, "Analyst"), posting("board", 1, 0, "analyst", "9 LPA"), posting("board", 2, 1, "Tester", None)]
    refresh_all(tables, spark.createDataFrame(first, POSTING))
    assert stored_from(tables) == [("Analyst", "listing")]
    assert tables.read(HISTORY).count() == 2
    assert tables.read("market_kpis").first() is not None

    refresh_all(tables, spark.createDataFrame(first, POSTING))
    assert tables.version()[0] == 1
    more = spark.createDataFrame([posting("board", 3, 2, "Engineer")], POSTING)
    refresh_all(tables, more)
    assert stored_from(tables) == [("Analyst", "listing"), ("Engineer", "board")]

    broken = spark.createDataFrame([posting("board", 4, 3, "Broken")], POSTING).withColumn("salary", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(PySparkException, match="unreadable"):
        refresh_all(tables, broken)
    assert tables.version()[0] == 2 and tables.read(HISTORY).count() == 3


def stored_from(tables):
    return sorted(tuple(row) for row in tables.read(LISTINGS).select("job_title", "origin").collect())


def test_files_with_different_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('row_no,job_title,company,note\n1," two\nlines, ""quoted"" ",NA,007\n2,b\\n,na,\n', "utf-8")
    (tmp_path / "b.csv").write_text("Company Name,row_no,Designation\n₹ Ltd,3,None \n#N/A,4,null\n", "utf-8")
    (tmp_path / "empty.csv").write_text("row_no,company\n", "utf-8")
    rows = read_listing_files(spark, str(tmp_path))
    found = {row.row_no: (row.job_title, row.company, row.note) for row in rows.collect()}
    assert found == {
        "1": (' two\nlines, "quoted" ', None, "007"), "2": ("b\\n", "na", None), "3": ("None ", "₹ Ltd", None), "4": (None, None, None),
    }
    with pytest.raises(AnalysisException):
        read_listing_files(spark, str(tmp_path / "absent"))
