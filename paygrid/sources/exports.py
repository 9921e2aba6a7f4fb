"""External listing exports: all-text scans and header harmonisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.dictionaries import COLUMN_ALIASES, NULL_TOKENS
from paygrid.functions.text import null_if_token
from paygrid.sources.tables import table_path

KEY_COLUMN = "row_no"


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An export with every column as text (the record key stays a number);
    ``NA``, ``N/A``, ``None``, ``null`` and empty text become null."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = []
    for field in df.schema.fields:
        if field.name == KEY_COLUMN:
            cols.append(F.col(field.name).cast("bigint"))
        else:
            text = F.col(f"`{field.name}`").cast("string")
            cols.append(null_if_token(text, NULL_TOKENS).alias(field.name))
    return df.select(*cols)


def harmonized_names(columns: list[str], aliases: dict[str, str] = COLUMN_ALIASES) -> list[str]:
    """Canonical name of every header, in order.

    Headers are looked up without case, white space and underscores. Of the
    headers that mean the same canonical column the first one takes its name,
    unless the export has a column of that name already; all others stay.
    """
    meanings = [aliases.get("".join(header.lower().replace("_", " ").split())) for header in columns]
    leaders = {meaning: meanings.index(meaning) for meaning in set(meanings) - set(columns) - {None}}
    renamed = {position: meaning for meaning, position in leaders.items()}
    return [renamed.get(position, header) for position, header in enumerate(columns)]


def harmonize(df: DataFrame, aliases: dict[str, str] = COLUMN_ALIASES) -> DataFrame:
    """Rename a differently headed export to canonical raw listing names."""
    return df.toDF(*harmonized_names(df.columns, aliases))


def header_mapping(spark: SparkSession, exports: dict[str, DataFrame]) -> DataFrame:
    """One row per (export, column): its original header and resulting name."""
    rows = []
    for export, df in exports.items():
        for ordinal, (header, name) in enumerate(zip(df.columns, harmonized_names(df.columns))):
            rows.append((export, ordinal, header, name))
    return spark.createDataFrame(rows, "export string, ordinal int, header string, name string")
