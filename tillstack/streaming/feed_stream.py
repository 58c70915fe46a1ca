"""Structured Streaming ingestion of the CSV files that stores deliver.

Files land under a folder as ``inbound/stNNN/inv_YYYYMMDD.csv`` and are read whole (one row
per file) by the file stream source, which records in its checkpoint which files each
micro-batch holds.  Each micro-batch is handled by ``foreachBatch``:

* lines are numbered, classified and parsed exactly as in batch ingestion;
* accepted rows are written to ``accepted`` partitioned by the month of their invoice time
  and the batch id, rejected lines to ``quarantine`` partitioned by batch id, both with
  dynamic partition overwrite - a batch replayed after a failure rewrites exactly its own
  partitions, so no line is lost or stored twice;
* daily totals are computed after the last batch from all accepted rows, deduplicated and
  cleaned as the sales fact table, so late, resent and repeated lines count once, on their day.

Restarting the query with the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tillstack.functions.calendar import parse_invoice_time
from tillstack.operators.cleaning import sales_detail
from tillstack.operators.summaries import DAILY_COLUMNS, daily_summary
from tillstack.sources.feed import (
    FEED_LINE_COLUMNS,
    FEED_SURVIVOR_ORDER,
    classify_feed_lines,
    lines_from_files,
    parse_feed_fields,
)

PARTITION_MONTH = "invoice_month"


@dataclass(frozen=True)
class FeedStore:
    """Folders of a feed ingestion: landing files, outputs and the stream checkpoint."""

    landing: str
    output: str

    @property
    def accepted(self) -> str:
        return f"{self.output}/accepted"

    @property
    def quarantine(self) -> str:
        return f"{self.output}/quarantine"

    @property
    def daily(self) -> str:
        return f"{self.output}/daily"

    @property
    def checkpoint(self) -> str:
        return f"{self.output}/_checkpoint"


def _month_of(text_col) -> F.Column:
    ts = parse_invoice_time(text_col)
    return F.year(ts) * 100 + F.month(ts)


def delivered_files(spark: SparkSession, store: FeedStore, files_per_batch: int = 50) -> DataFrame:
    """Stream of whole delivered files: one row per file with its path and text."""
    return (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", True)
        .load(store.landing)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))
    )


def _write_batch(store: FeedStore):
    def handle(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        lines = lines_from_files(files, store.landing)
        classified = classify_feed_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted = parse_feed_fields(classified.filter(F.col("kind") == "accepted")).withColumns(
                {PARTITION_MONTH: _month_of(F.col("invoice_date")), "batch_id": F.lit(batch_id).cast("bigint")}
            )
            quarantine = (
                classified.filter(F.col("kind") == "rejected")
                .select(*FEED_LINE_COLUMNS)
                .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            )
            (
                accepted.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PARTITION_MONTH, "batch_id")
                .parquet(store.accepted)
            )
            (
                quarantine.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(store.quarantine)
            )
        finally:
            classified.unpersist()

    return handle


def refresh_daily(spark: SparkSession, store: FeedStore) -> None:
    """Recompute the daily totals from all accepted rows."""
    rows = _read(spark, store.accepted, ACCEPTED_SCHEMA).drop("batch_id", PARTITION_MONTH)
    daily = daily_summary(sales_detail(rows, order_by=FEED_SURVIVOR_ORDER)).withColumn(
        PARTITION_MONTH, F.col("year") * 100 + F.col("month")
    )
    (
        daily.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_MONTH)
        .parquet(store.daily)
    )


def run_feed_stream(
    spark: SparkSession,
    store: FeedStore,
    *,
    daily_totals: bool = False,
    files_per_batch: int = 50,
    query_name: str | None = None,
) -> None:
    """Ingest every delivered file not yet processed, then stop.

    Progress is recorded in the store's checkpoint, so calling this again after a stop or
    a failure continues with the files not yet committed, with or without ``daily_totals``.
    The totals are computed once after the last batch, from the stored rows.
    """
    query = (
        delivered_files(spark, store, files_per_batch)
        .writeStream.foreachBatch(_write_batch(store))
        .option("checkpointLocation", store.checkpoint)
        .trigger(availableNow=True)
    )
    if query_name:
        query = query.queryName(query_name)
    handle = query.start()
    handle.awaitTermination()
    if daily_totals:
        refresh_daily(spark, store)


ACCEPTED_SCHEMA = (
    "file_name string, line_no bigint, invoice_no string, stock_code string, description string, "
    "quantity int, invoice_date string, unit_price decimal(12,3), customer_id bigint, "
    f"country string, {PARTITION_MONTH} int, batch_id bigint"
)
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, batch_id bigint"
DAILY_SCHEMA = (
    "order_date date, year int, month int, quarter int, dayofweek int, order_count bigint, "
    "total_amount decimal(14,2), total_quantity bigint, product_count bigint, "
    f"customer_count bigint, {PARTITION_MONTH} int"
)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def ingested_rows(spark: SparkSession, store: FeedStore) -> DataFrame:
    """All accepted rows ingested so far, one per (file_name, line_no)."""
    return _read(spark, store.accepted, ACCEPTED_SCHEMA).drop("batch_id", PARTITION_MONTH)


def quarantined_lines(spark: SparkSession, store: FeedStore) -> DataFrame:
    """All rejected lines so far, with their origin."""
    return _read(spark, store.quarantine, QUARANTINE_SCHEMA).drop("batch_id")


def running_daily_summary(spark: SparkSession, store: FeedStore) -> DataFrame:
    """The daily totals over every file ingested so far."""
    return _read(spark, store.daily, DAILY_SCHEMA).select(*DAILY_COLUMNS)
