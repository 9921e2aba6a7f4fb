"""Per-value rules, checked as one DataFrame per rule on example tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paygrid.functions.parsing import (
    city_from_location,
    company_tier,
    experience_years,
    metro,
    posting_date,
    role_family,
    seniority,
    title_group_key,
)
from paygrid.functions.skills import tag_skills


def _apply(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_skill_tags(spark):
    cases = [
        ("Night shift at the warehouse, own bike needed", []),
        ("", []),
        (None, []),
        ("You will port our JavaScript widgets", ["Javascript"]),
        ("PYTHON first; more python later", ["Python"]),
        ("a course in machine learning helps", ["Machine Learning"]),
    ]
    assert _apply(spark, [text for text, _ in cases], tag_skills) == [tags for _, tags in cases]
    assert "R" in _apply(spark, ["Charts are drawn in R or Excel"], tag_skills)[0]


def test_experience_years(spark):
    cases = {"2 to 7 Yrs": 4.5, "9 years": 9.0, "Freshers welcome": 0.0, "Not Mentioned": None, "8 months": 8.0,
             "12+ years": 12.0, None: None}
    assert _apply(spark, list(cases), experience_years) == list(cases.values())


def test_city_from_location(spark):
    cases = {"Baner, Pune": "Baner", "Work From Home": "Remote", "wfh": "Remote", "Chennai": "Chennai",
             None: "Unknown", "\tKochi\n, KL": "Kochi"}
    assert _apply(spark, list(cases), city_from_location) == list(cases.values())


def test_posting_date(spark):
    today = dt.date(2026, 3, 10)
    cases = {"2025-11-02": dt.date(2025, 11, 2), "4 days ago": today - dt.timedelta(4),
             "3 WEEKS ago": today - dt.timedelta(21), "2 months ago": today - dt.timedelta(60),
             "100001 days ago": today - dt.timedelta(100001), "99999999999 months ago": None,
             "99999999999999999999 days ago": None, "Just posted": None, "30+ days ago": None, "2026-02-30": None,
             None: None, " 2026-01-09T08:15:00Z": dt.date(2026, 1, 9)}
    assert _apply(spark, list(cases), lambda c: posting_date(c, F.lit(today))) == list(cases.values())


def test_company_tier(spark):
    cases = {"Google India": "FAANG", "Infosys Limited": "Indian IT", "Tiny Unknown Co": "Startup",
             "": "Startup", None: "Startup", "Intellect": "FAANG", "Sapient": "MNC",
             "Acme Consulting": "Indian IT", "Metaphor Labs": "FAANG", "Visapoint Retail": "MNC",
             "Solara Systems": "Indian IT", "Not Mentioned": "Startup"}
    assert _apply(spark, list(cases), company_tier) == list(cases.values())


def test_role_family(spark):
    cases = {"Lead Data Scientist": "Data Scientist", "Data Engineer II": "Data Engineer", "Data Analyst - Retail": "Data Analyst",
             "Java Software Engineer": "Software Engineer", "DevOps Engineer (Nights)": "DevOps Engineer",
             "Forklift Operator": "Other Tech"}
    assert _apply(spark, list(cases), role_family) == list(cases.values())


def test_seniority(spark):
    cases = {"Marketing Intern": 0, "Junior Tester": 1, "Database Administrator": 2, "Senior Tester": 3, None: 2}
    assert _apply(spark, list(cases), seniority) == list(cases.values())


def test_metro(spark):
    cases = {"Bengaluru": "Bangalore", " whitefield ": "Bangalore", "Gurugram": "Delhi", "kolkata": "Kolkata",
             "Hyderbaad": "Hyderbaad", "Not Mentioned": "Not Mentioned", "node.js city": "Node.Js City",
             None: "Unknown"}
    assert _apply(spark, list(cases), metro) == list(cases.values())


def test_title_group_key(spark):
    cases = {"Senior Data-Scientist (ML)": "senior data scientist", "!!!": "", "Unknown": "unknown"}
    assert _apply(spark, list(cases), title_group_key) == list(cases.values())


@pytest.mark.parametrize("value,places,expected", [(2.675, 2, 2.67), (0.125, 2, 0.12), (0.375, 2, 0.38), (12.345, 1, 12.3)])
def test_python_rounding(spark, value, places, expected):
    from paygrid.functions.numbers import py_round

    assert spark.range(1).select(py_round(F.lit(value), places)).first()[0] == expected == round(value, places)


def test_first_header_of_a_meaning_takes_its_name():
    from paygrid.sources.exports import harmonized_names

    assert harmonized_names(["Designation", "role", "City", "CTC", "rating"]) == ["job_title", "role", "location", "salary", "rating"]
    assert harmonized_names(["city", "location", " Key_Skills "]) == ["city", "location", "skills"]
