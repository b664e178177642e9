"""Structured Streaming jobs that keep the clean quotes, bars and alerts current.

Quotes are read as a stream of delivered Parquet files. Each micro-batch is
added to :class:`QuoteBatches` with ``foreachBatch``; the checkpoint
records which files were consumed, and a batch replayed after a stop is harmless.
No row is dropped for lateness: a late row or a correction revises its months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from pricecast.streaming.store import QuoteBatches

RAW_SCHEMA = StructType([
    StructField("quote_id", LongType()),
    StructField("fecha", StringType()),
    StructField("mercado", StringType()),
    StructField("producto", StringType()),
    StructField("precio", StringType()),
    StructField("source_file", StringType()),
    StructField("received_at", TimestampNTZType()),
])


def quote_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Raw quote rows from Parquet files landing in the folder ``source``.

    ``file_glob`` restricts the files read (such as ``"market_quotes*"``).
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_quote_ingest(
    spark: SparkSession,
    source: str,
    batches: QuoteBatches,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> QuoteBatches:
    """Consume everything available under ``source`` into ``batches`` and stop.

    Restarting with the same ``checkpoint`` resumes after the last committed
    micro-batch.
    """
    query = (
        quote_stream(spark, source, max_files_per_trigger, file_glob)
        .writeStream.foreachBatch(batches.add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return batches
