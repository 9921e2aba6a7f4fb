"""Scan of CSV listing files whose headers differ from file to file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.functions.text import null_if_token
from paygrid.session import store
from paygrid.sources.exports import harmonized_names

#: Texts that stand for a missing value, in exactly this spelling.
MISSING = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]
#: The most columns that a file may have.
MAX_COLUMNS = 100


def read_listing_files(spark: SparkSession, path: str, missing: list[str] = MISSING) -> DataFrame:
    """All records of the CSV files under ``path``, with canonical column names.

    The files are parsed once and by position, many at a time. The first record
    of each names its columns, and its values are then put under these names; a
    column that a file lacks is null, one that no alias knows keeps its name. All
    values stay as written, line breaks and spaces included, but for ``missing``
    ones, which become null. Records end with a line feed. A path that doesn't
    exist, or a file with too many columns, fails the job.
    """
    places = [f"c{i}" for i in range(MAX_COLUMNS + 1)]
    parsed = spark.read.csv(
        path, schema=", ".join(f"{c} string" for c in places), header=False, multiLine=True, quote='"', escape='"', lineSep="\n",
        recursiveFileLookup=True,
    )
    parsed = store(parsed.select("*", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place")), "listing-files")
    # One row per file, and then one per kind of header.
    headers = parsed.groupBy("file").agg(F.min("place").alias("head"), F.min_by(F.array(*places), "place").alias("names"))
    kinds = [row["names"] for row in headers.select("names").distinct().collect()]
    if any(names[-1] is not None for names in kinds):
        raise ValueError(f"a listing file has more than {MAX_COLUMNS} columns")
    names = [harmonized_names([name for name in kind if name is not None]) for kind in kinds]
    known = F.array(*(F.array(*(F.lit(name).cast("string") for name in kind)) for kind in kinds)) if kinds else F.array()
    headers = headers.select("file", "head", F.array_position(known, F.col("names")).alias("kind"))

    def value(column: str):
        found = F.lit(None).cast("string")
        for kind, columns in enumerate(names, 1):
            if column in columns:
                found = F.when(F.col("kind") == kind, F.col(places[columns.index(column)])).otherwise(found)
        return null_if_token(found, missing).alias(column)

    records = parsed.join(headers, "file").where(F.col("place") != F.col("head"))
    return records.select(*(value(column) for column in dict.fromkeys(c for columns in names for c in columns)))
