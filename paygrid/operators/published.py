"""Tables kept by month that are replaced month by month, and all at once.

A change first writes new files and then one small version record that names
the folders now in use. Readers follow the newest complete record, so they see
either all tables as they were or all as they are after the change, and a job
that dies halfway leaves the tables as they were. Files of months that didn't
change are used on and are never rewritten.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygrid.operators.dedup import ORDER_COLUMNS, POSTING_KEY
from paygrid.session import store

MONTH = "post_month"
#: The part of rows without a posting date, as Spark names its folder.
UNDATED = "__HIVE_DEFAULT_PARTITION__"
MERGE_REPORT = "batch string, new_rows long, updated_rows long, total_rows long"


class PublishedTables:
    """The tables under one folder. ``parts`` of a table are its months, or any
    names that the writer gives."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _names(self, path: str) -> list[str]:
        """Names in a folder; none if it doesn't exist."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []

    def version(self) -> tuple[int, dict]:
        """Number and content of the newest complete version; 0 for none yet."""
        for name in sorted(self._names(f"{self.root}/versions"), reverse=True):
            if "_SUCCESS" in self._names(f"{self.root}/versions/{name}"):
                return int(name), json.loads(self.spark.read.text(f"{self.root}/versions/{name}").first()[0])
        return 0, {"tables": {}, "applied": []}

    def applied(self) -> list[str]:
        """Batches that merges have applied, as table:batch."""
        return self.version()[1]["applied"]

    def read(self, table: str, parts: list[str] | None = None) -> DataFrame | None:
        """A table as last published, or only some of its parts; None if there is none."""
        known = self.version()[1]["tables"].get(table)
        if known is None:
            return None
        paths = [path for part, path in known["parts"].items() if parts is None or part in parts]
        return self.scan(T.StructType.fromJson(known["schema"]), paths)

    def scan(self, schema: T.StructType, paths: list[str]) -> DataFrame:
        """Written parts, published or not."""
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write_months(self, rows: DataFrame) -> tuple[T.StructType, dict[str, str]]:
        """Write rows by the month of date_posted; returns their schema and parts.
        They are not visible until published."""
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        rows.withColumn(MONTH, F.date_format("date_posted", "yyyy-MM")).write.partitionBy(MONTH).parquet(path)
        folders = [name for name in self._names(path) if name.startswith(f"{MONTH}=")]
        return rows.schema, {name.partition("=")[2]: f"{path}/{name}" for name in folders}

    def write_part(self, rows: DataFrame) -> tuple[T.StructType, dict[str, str]]:
        """Write rows as one part with a new name."""
        name = uuid.uuid4().hex
        rows.write.parquet(f"{self.root}/data/{name}")
        return rows.schema, {name: f"{self.root}/data/{name}"}

    def publish(self, written: dict[str, tuple[T.StructType, dict[str, str]]], replaced: dict[str, list[str] | None], applied: list[str] = ()) -> int:
        """Make written parts of some tables visible together.

        ``replaced`` names the parts of each table that give way: None for all,
        an empty list for none. The version's folder can be made only once, so of
        two writers at the same time the second fails. Returns the new version.
        """
        content = self.version()[1]
        number = max([0, *map(int, self._names(f"{self.root}/versions"))]) + 1
        for table, (schema, parts) in written.items():
            old = content["tables"].get(table, {"parts": {}})["parts"]
            gone = old if replaced[table] is None else replaced[table]
            kept = {part: path for part, path in old.items() if part not in gone}
            content["tables"][table] = {"schema": json.loads(schema.json()), "parts": kept | parts}
        content["applied"] = [*content["applied"], *applied]
        record = self.spark.createDataFrame([(json.dumps(content),)], "value string").coalesce(1)
        record.write.mode("error").text(f"{self.root}/versions/{number:010d}")
        return number


def same_key(left: DataFrame, right: DataFrame, key: list[str]):
    return reduce(lambda a, b: a & b, (left[c].eqNullSafe(right[c]) for c in key))


def posting_months(rows: DataFrame) -> list[str]:
    """Months of some rows; there are at most as many as the calendar has."""
    found = rows.select(F.date_format("date_posted", "yyyy-MM").alias("month")).distinct().collect()
    return [row["month"] or UNDATED for row in found]


def merge_batches(
    tables: PublishedTables, table: str, rows: DataFrame, batch_col: str = "batch_id", order: list[str] = ORDER_COLUMNS, key: list[str] = POSTING_KEY
) -> DataFrame:
    """Apply batches of rows to a filled table, in the order of ``batch_col``.

    A row replaces the stored row of its key as a whole, or is added; among the
    rows of a key the last by ``order`` stays, which must follow the batches.
    Columns that the table lacks are added to it, null in older rows. Only the
    months that the rows fall into are rewritten. Batches applied before are left
    out, so a repeated run changes nothing. Returns, per batch, the rows with new
    keys, those whose key was stored by then, and all stored rows afterwards.
    """
    spark, number = tables.spark, f"{batch_col}_number"
    done = [name.partition(":")[2] for name in tables.applied() if name.startswith(f"{table}:")]
    fresh = rows.where(~F.col(batch_col).cast("string").isin(done)) if done else rows
    # Per key the last row, and every batch that had one: one shuffle for both.
    last = F.max_by(F.struct(*fresh.columns), F.struct(*order)).alias("row")
    grouped = fresh.groupBy(*key).agg(last, F.array_sort(F.collect_set(batch_col)).alias(number))
    staged = store(grouped.select("row.*", number), "merge")
    months = posting_months(staged)
    if not months:
        return spark.createDataFrame([], MERGE_REPORT)

    incoming, stored, total = staged.drop(number), tables.read(table, months), 0
    merged, keys = incoming, staged.select(number, F.lit(False).alias("stored"))
    if stored is not None:
        total = tables.read(table).count()
        merged = stored.join(incoming, same_key(stored, incoming, key), "left_anti").unionByName(incoming, allowMissingColumns=True)
        there = stored.select(*key, F.lit(True).alias("there"))
        keys = staged.join(there, same_key(staged, there, key), "left").select(number, F.coalesce("there", F.lit(False)).alias("stored"))
    counts = keys.select("stored", F.posexplode(number).alias("place", "batch")).groupBy("batch").agg(
        F.count_if((F.col("place") == 0) & ~F.col("stored")).alias("new_rows"), F.count("*").alias("rows")
    )
    counted = sorted(counts.collect(), key=lambda row: row["batch"])  # one row a batch
    report = []
    for row in counted:
        total += row["new_rows"]
        report.append((str(row["batch"]), row["new_rows"], row["rows"] - row["new_rows"], total))
    tables.publish({table: tables.write_months(merged)}, {table: months}, [f"{table}:{batch}" for batch, *_ in report])
    return spark.createDataFrame(report, MERGE_REPORT)


def replace_months(tables: PublishedTables, table: str, rows: DataFrame, months: list[str]) -> None:
    """Let all stored rows of some months (yyyy-MM) give way to those of ``rows``
    that fall into them. Files of other months are not touched."""
    wanted = rows.where(F.date_format("date_posted", "yyyy-MM").isin(months))
    none = tables.read(table, [])
    widened = wanted if none is None else none.unionByName(wanted, allowMissingColumns=True)
    tables.publish({table: tables.write_months(widened)}, {table: months})
