"""The listing store: clean listings, newest row per posting key, written as
Parquet partitioned by posting month.

Because the posting date is part of the key, replacing a row only ever
rewrites the month that it falls into; ``published`` does so in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygrid.operators.dedup import POSTING_KEY, latest_per_key

MONTH = "post_month"

STORE_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("date_posted", T.DateType()),
        T.StructField("location", T.StringType()),
        T.StructField("experience", T.StringType()),
        T.StructField("salary", T.StringType()),
        T.StructField("salary_min", T.StringType()),
        T.StructField("salary_max", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("skills", T.ArrayType(T.StringType())),
        T.StructField("salary_lpa", T.DoubleType()),
        T.StructField("salary_min_lpa", T.DoubleType()),
        T.StructField("salary_max_lpa", T.DoubleType()),
        T.StructField("salary_is_predicted", T.IntegerType()),
        T.StructField("experience_years", T.DoubleType()),
        T.StructField("company_tier", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, F.date_format("date_posted", "yyyy-MM"))


def write_store(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write listings as a store partitioned by posting month."""
    _with_month(df).write.mode(mode).partitionBy(MONTH).parquet(path)


def read_store(spark: SparkSession, path: str, schema: T.StructType = STORE_SCHEMA) -> DataFrame:
    """Scan a store back with its declared column types."""
    full = T.StructType(list(schema.fields) + [T.StructField(MONTH, T.StringType())])
    return spark.read.schema(full).parquet(path).drop(MONTH)


def build_store(clean: DataFrame, path: str) -> DataFrame:
    """Write the newest clean row per posting key and scan the store back."""
    write_store(latest_per_key(clean), path)
    return read_store(clean.sparkSession, path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def evolve_merge(old_store: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into a store written under an older schema.

    Columns are widened by name; old rows without an employer tier get one
    from their company name, and rows without provenance are scrape rows.
    The newest row per posting key then wins.
    """
    from paygrid.functions.parsing import company_tier

    combined = old_store.unionByName(batch, allowMissingColumns=True)
    combined = combined.withColumn(
        "company_tier", F.coalesce(F.col("company_tier"), company_tier(F.col("company")))
    ).withColumn("source", F.coalesce(F.col("source"), F.lit("scrape")))
    return latest_per_key(combined).select(*STORE_COLUMNS)
