"""Streaming deduplication, page ingest, store refresh and landing volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.operators.cleaning import batch_date
from paygrid.operators.dedup import unseen
from paygrid.operators.incremental import LISTINGS, add_listings
from paygrid.operators.published import PublishedTables
from paygrid.operators.store import STORE_COLUMNS, _exists
from paygrid.session import store
from paygrid.sources import feeds


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def append_unseen(spark: SparkSession, history_path: str, rows: DataFrame) -> None:
    """Append the first row of every identity not yet in the history table, so
    that the same rows can come again and add nothing."""
    history = spark.read.parquet(history_path) if _exists(spark, history_path) else None
    store(unseen(rows, history), "unseen").write.mode("append").parquet(history_path)


def stream_first_seen(raw_stream: DataFrame, history_path: str, checkpoint: str) -> DataFrame:
    """Keep the first arrival of every listing identity from a raw stream.

    The seen identities are the history table itself; the stream checkpoint
    records which files were processed. No watermark: an identity is never
    emitted twice, however late a repeat lands.
    """
    spark = raw_stream.sparkSession

    def handle(batch: DataFrame, epoch: int) -> None:
        append_unseen(spark, history_path, batch)

    _run(raw_stream, handle, checkpoint, "listing_first_seen")
    return spark.read.parquet(history_path)


def stream_pages(board_stream: DataFrame, aggregator_stream: DataFrame, raw_path: str, checkpoint: str) -> DataFrame:
    """Flatten both providers' pages as they land into one raw table keyed by
    (provider, request_seq, position); a re-landed page adds nothing."""
    spark = board_stream.sparkSession

    def handler(provider: str, flatten):
        def handle(batch: DataFrame, epoch: int) -> None:
            rows = flatten(batch).withColumn("provider", F.lit(provider))
            if _exists(spark, raw_path):
                done = spark.read.parquet(raw_path).filter(F.col("provider") == provider).select("request_seq").distinct()
                rows = rows.join(done, "request_seq", "left_anti")
            rows.write.mode("append").parquet(raw_path)

        return handle

    _run(board_stream, handler("board", feeds.board_listings), f"{checkpoint}/board", "board_pages")
    _run(aggregator_stream, handler("aggregator", feeds.aggregator_listings), f"{checkpoint}/aggregator", "aggregator_pages")
    cols = ["provider"] + feeds.FEED_COLUMNS
    return spark.read.parquet(raw_path).select(*cols)


def stream_refresh(raw_stream: DataFrame, tables: PublishedTables, checkpoint: str) -> DataFrame:
    """Keep the listing store current from a raw listing stream.

    Each micro-batch costs in proportion to its new rows and the months that
    they change. History, medians and store change together, so a micro-batch
    that comes again after a stop changes nothing.
    """
    _run(raw_stream, lambda batch, epoch: add_listings(tables, batch), checkpoint, "store_refresh")
    return tables.read(LISTINGS).select(*STORE_COLUMNS)


def stream_landing_volume(raw_stream: DataFrame, work_dir: str, checkpoint: str) -> DataFrame:
    """Arrivals per landing day: rows, rows that landed after their batch
    day, and rows that were the first of their identity."""
    spark = raw_stream.sparkSession
    history = f"{work_dir}/raw_history"
    counts = f"{work_dir}/counts"

    def handle(batch: DataFrame, epoch: int) -> None:
        append_unseen(spark, history, batch)
        # A first row is in the history, whether this run or a stopped one put it there.
        fresh = spark.read.parquet(history).select("ingest_seq", F.lit(True).alias("_new"))
        day = batch_date(F.col("batch_id"))
        late = F.to_date(F.col("landed_at")) > day
        stats = (
            batch.join(fresh, "ingest_seq", "left")
            .groupBy(day.alias("batch_date"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(late).alias("late_rows"),
                F.count_if(F.col("_new").isNotNull()).alias("new_identities"),
            )
            .withColumn("epoch", F.lit(epoch))
        )
        stats.write.mode("overwrite").parquet(f"{counts}/epoch={epoch}")

    _run(raw_stream, handle, checkpoint, "landing_volume")
    return (
        spark.read.parquet(counts)
        .groupBy("batch_date")
        .agg(F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"),
             F.sum("new_identities").alias("new_identities"))
    )
