"""The store kept current bit by bit equals one built from the whole history."""

from pyspark.sql import functions as F

from paygrid.operators.cleaning import clean_listings
from paygrid.operators.dedup import first_seen, latest_per_key
from paygrid.operators.incremental import LISTINGS, add_listings
from paygrid.operators.published import PublishedTables
from paygrid.operators.store import STORE_COLUMNS
from paygrid.session import new_work_dir
from paygrid.sources.tables import RAW_LISTING_SCHEMA, read_table
from paygrid.streaming.jobs import stream_landing_volume, stream_refresh


def listing(seq, batch, title, experience, company="Acme", date="2026-01-05"):
    values = {"ingest_seq": seq, "batch_id": batch, "job_title": title, "company": company, "location": "Pune", "experience": experience}
    values |= {"salary": "10 LPA", "date_posted": date}
    return tuple(values.get(name) for name in RAW_LISTING_SCHEMA.names)


def test_a_new_median_rewrites_only_its_months(spark):
    tables = PublishedTables(spark, new_work_dir(spark, "test-medians"))
    first = [listing(1, 0, "Tester", "2 yrs"), listing(2, 0, "Tester", None, "Beta"), listing(3, 0, "Analyst", "7 yrs", date="2026-03-01")]
    add_listings(tables, spark.createDataFrame(first, RAW_LISTING_SCHEMA))
    before = tables.version()[1]["tables"][LISTINGS]["parts"]
    add_listings(tables, spark.createDataFrame([listing(4, 1, "Tester", "6 yrs", "Gamma", "2026-02-01")], RAW_LISTING_SCHEMA))
    after = tables.version()[1]["tables"][LISTINGS]["parts"]
    assert {row.ingest_seq: row.experience_years for row in tables.read(LISTINGS).collect()} == {1: 2.0, 2: 4.0, 3: 7.0, 4: 6.0}
    assert {month for month in after if after[month] != before.get(month)} == {"2026-01", "2026-02"}


def test_stopped_and_repeated_runs_give_the_full_store(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.001", "raw_listings")
    work = new_work_dir(spark, "test-refresh")
    tables = PublishedTables(spark, f"{work}/tables")
    for number, (start, end) in enumerate([(0, 50), (51, 120), (121, 181)]):
        part = raw.where(F.col("batch_id").between(start, end))
        part.write.mode("append").parquet(f"{work}/landing")
        if number == 1:
            # As if a run had stopped after its tables were published.
            add_listings(tables, part)
        stream = spark.readStream.schema(RAW_LISTING_SCHEMA).parquet(f"{work}/landing")
        found = stream_refresh(stream, tables, f"{work}/checkpoint")
    expected = latest_per_key(clean_listings(first_seen(raw))).select(*STORE_COLUMNS)
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()


def test_replayed_batch_keeps_its_new_identities(spark):
    work = new_work_dir(spark, "test-volume")
    rows = spark.createDataFrame([listing(1, 0, "Tester", None), listing(2, 0, "tester", None)], RAW_LISTING_SCHEMA)
    rows.write.parquet(f"{work}/landing")
    for run in ("first", "again"):
        stream = spark.readStream.schema(RAW_LISTING_SCHEMA).parquet(f"{work}/landing")
        (day,) = stream_landing_volume(stream, f"{work}/state", f"{work}/checkpoint-{run}").collect()
        assert (day.rows, day.new_identities) == (2, 1)
