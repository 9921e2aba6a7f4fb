"""Histories, rankings and trends on small tables, compared with plain Python."""

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from paygrid.operators import landings, ranking
from paygrid.plans.ingest import export_raw_csv, landed_files, read_raw_csv
from paygrid.session import new_work_dir


def test_posting_history_equals_a_walk_over_its_rows(spark):
    draw = random.Random(3)
    rows = []
    for seq in range(400):
        title = draw.choice(["Tester", "TESTER", None, "Analyst"]) if seq % 3 else "Lead"
        # Row numbers far apart fall into different pieces of one batch.
        rows.append((seq * draw.choice([1, 7000]) * 1000 + seq, seq // 25, title, "Acme", "Pune", draw.choice(["10 LPA", "12 LPA", "unpaid", None])))
    raw = spark.createDataFrame(rows, "ingest_seq long, batch_id long, job_title string, company string, location string, salary string")
    found = {row.ingest_seq: row for row in landings.posting_history(raw.repartition(5)).collect()}
    groups = {}
    for row in sorted(rows, key=lambda row: (row[1], row[0])):
        groups.setdefault(row[2] and row[2].lower(), []).append(row)
    assert len(found) == len(groups)
    for group in groups.values():
        row, days = found[group[0][0]], [r[1] for r in group]
        pay = [float(r[5].split()[0]) for r in group if r[5] and r[5] != "unpaid"]
        assert (row.first_seen, row.last_seen) == tuple(dt.date(2026, 1, 1) + dt.timedelta(day) for day in (days[0], days[-1]))
        assert (row.landings, row.longest_gap_days) == (len(group), max(b - a for a, b in zip(days, days[1:])))
        assert (row.first_lpa, row.last_lpa, row.pay_changes) == (pay[0], pay[-1], sum(a != b for a, b in zip(pay, pay[1:])))


def test_searches_count_repeated_pages_once(spark):
    pages = spark.createDataFrame([(1, "sql", "Pune"), (1, "sql", "Pune"), (2, "sql", "Pune"), (3, "java", "Delhi")], "request_seq long, keyword string, search_city string")
    listings = spark.createDataFrame([(1,), (1,), (2,)], "request_seq long")
    rows = landings.search_yield(pages, listings, spark.createDataFrame([(1,)], "seq long")).collect()
    assert sorted(map(tuple, rows)) == [("java", "Delhi", 1, 0, 0, 0.0), ("sql", "Pune", 2, 3, 1, 0.5)]


def test_rank_has_no_gaps_over_many_tasks(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("value"), F.lit("kept").alias("note")).repartition(9)
    found = ranking.with_rank(rows, F.desc("value")).orderBy("rank").collect()
    assert [row["rank"] for row in found] == list(range(1, 5001))
    assert [row.value for row in found] == sorted((row.value for row in found), reverse=True)


def test_employers_rank_by_exact_means(spark):
    pay = {"B Ltd": [10.0, 10.0, 10.01], "A Ltd": [10.0, 10.01, 10.0], "C": [9.0, 9.5], "C.": [9.25], "unknown ": [50.0] * 4, "D": [11.0, 11.0]}
    listings = spark.createDataFrame([(name, value) for name, values in pay.items() for value in values], "company string, salary_lpa double")
    clusters = spark.createDataFrame([("C", "C"), ("C.", "C")], "company string, cluster string")
    found = [tuple(row) for row in ranking.employer_pay_ranking(listings, clusters).orderBy("rank").collect()]
    mean = float(Fraction(3001, 300))
    assert found == [(1, "A Ltd", 3, mean), (2, "B Ltd", 3, mean), (3, "C", 3, 9.25)]


def test_skill_trend_keeps_skills_without_demand(spark):
    january, march = dt.date(2026, 1, 9), dt.date(2026, 3, 1)
    rows = [(january, ["SQL", "sql "]), (january, []), (march, ["Java"]), (None, ["sql"])]
    found = ranking.skill_demand_trend(spark.createDataFrame(rows, "date_posted date, skills array<string>")).collect()
    assert sorted((row.month.month, row["rank"], row.skill, row.n, row.share) for row in found) == [
        (1, 1, "sql", 2, 1.0), (1, 2, "java", 0, 0.0), (3, 1, "java", 1, 1.0), (3, 2, "sql", 0, 0.0),
    ]


def test_exported_texts_read_back_unchanged(spark):
    texts = [None, "", "\\N", "\\\\N", 'a "quoted", text', "two\nlines\t", " ₹ 5 "]
    history = spark.createDataFrame([(text, "x") for text in texts], "job_title string, company string")
    path = new_work_dir(spark, "test-export")
    export_raw_csv(history, path)
    rows = read_raw_csv(spark, path).collect()
    assert {row.job_title for row in rows} == set(texts) and {row.salary for row in rows} == {"Not Mentioned"}


def test_landed_files_of_several_origins(spark, tmp_path):
    for origin, text in {"old": "number,Title,rating\n5,Tester,3.5\n", "new": "id,job title,work_mode\n6,Analyst,NULL\n"}.items():
        (tmp_path / origin).mkdir()
        (tmp_path / origin / "part.csv").write_text(text)
    rows = landed_files(spark, str(tmp_path), {"old": "number", "new": "id"}).collect()
    assert [(r.origin, r.record_id, r.job_title, r.rating, r.work_mode) for r in rows] == [("old", 5, "Tester", "3.5", None), ("new", 6, "Analyst", None, None)]
