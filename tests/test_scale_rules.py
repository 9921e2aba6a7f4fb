"""Plans stay narrow, audits fail loudly, and model fits are repeatable."""

import contextlib
import io
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paygrid.functions.skills import tag_skills
from paygrid.operators.cleaning import quality_audit
from paygrid.operators.market import top_cities
from paygrid.plans.base import store_facts


def test_statistics_never_read_descriptions(spark, data_root):
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        top_cities(store_facts(spark, os.path.join(data_root, "sf0.001"))).explain("formatted")
    assert "job_title" in printed.getvalue()
    assert "description" not in printed.getvalue()


def test_skill_tags_of_odd_texts(spark):
    cases = [
        (None, []),
        ("", []),
        ("...", []),
        ("SQL,sql;Sql", ["SQL"]),
        ("ſql and ScıKıT-learn", ["SQL", "Scikit-Learn"]),
        ("node.js, nodexjs, power  bi", ["Node.Js"]),
        ("xpower bi but deep learning_ and Deep Learning", ["Deep Learning"]),
        ("java_ éjava 5java", []),
    ]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "i int, text string")
    got = rows.select("i", tag_skills(F.col("text")).alias("skills")).orderBy("i").collect()
    assert [r.skills for r in got] == [want for _, want in cases]


def test_audit_fails_on_a_missing_value(spark):
    schema = "job_title string, company string, city string, salary_lpa double, experience_years double, imputed boolean"
    good = spark.createDataFrame([("Analyst", "Acme", "Pune", 5.0, 2.0, False)], schema)
    assert quality_audit(good).first().passed
    bad = good.unionByName(spark.createDataFrame([("Analyst", None, "Pune", 5.0, 2.0, False)], schema))
    with pytest.raises(PySparkException, match="1 clean rows lack"):
        quality_audit(bad).collect()
