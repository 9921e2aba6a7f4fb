"""The run ledger: one append-only row per training run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.sources.tables import RUN_LEDGER_SCHEMA


def append_run(spark: SparkSession, ledger_path: str, run: DataFrame) -> DataFrame:
    """Append run rows to the ledger table (earlier rows are never touched)
    and return the whole ledger."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in RUN_LEDGER_SCHEMA.fields]
    run.select(*cols).write.mode("append").parquet(ledger_path)
    return spark.read.schema(RUN_LEDGER_SCHEMA).parquet(ledger_path)
