"""Scans of the landed tables, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
    + [
        T.StructField(name, T.StringType())
        for name in (
            "job_title", "company", "location", "experience", "salary", "salary_min",
            "salary_max", "salary_is_predicted", "skills", "date_posted", "description",
        )
    ]
)

BOARD_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("request_seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("search_city", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("title", T.StringType()),
                        T.StructField("company", T.StructType([T.StructField("display_name", T.StringType())])),
                        T.StructField("description", T.StringType()),
                        T.StructField("created", T.StringType()),
                        T.StructField("salary_min", T.DoubleType()),
                        T.StructField("salary_max", T.DoubleType()),
                        T.StructField("salary_is_predicted", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

AGGREGATOR_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("request_seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("search_city", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField(
            "data",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("job_title", T.StringType()),
                        T.StructField("employer_name", T.StringType()),
                        T.StructField("job_city", T.StringType()),
                        T.StructField("job_state", T.StringType()),
                        T.StructField("job_description", T.StringType()),
                        T.StructField("job_min_salary", T.DoubleType()),
                        T.StructField("job_max_salary", T.DoubleType()),
                        T.StructField("job_salary_currency", T.StringType()),
                        T.StructField("job_salary_period", T.StringType()),
                        T.StructField("job_required_skills", T.ArrayType(T.StringType())),
                        T.StructField(
                            "job_required_experience",
                            T.StructType([T.StructField("required_experience_in_months", T.DoubleType())]),
                        ),
                        T.StructField("job_posted_at_datetime_utc", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("experience_years", T.DoubleType()),
        T.StructField("skills", T.ArrayType(T.StringType())),
    ]
)

RUN_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("stored_rows", T.LongType()),
        T.StructField("n_samples", T.LongType()),
        T.StructField("best_model", T.StringType()),
        T.StructField("test_mae_lpa", T.DoubleType()),
        T.StructField("test_r2", T.DoubleType()),
        T.StructField("n_features", T.IntegerType()),
    ]
)

SCHEMAS = {
    "raw_listings": RAW_LISTING_SCHEMA,
    "board_pages": BOARD_PAGE_SCHEMA,
    "aggregator_pages": AGGREGATOR_PAGE_SCHEMA,
    "profiles": PROFILE_SCHEMA,
    "run_history": RUN_LEDGER_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed table; known tables are read with their explicit schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
