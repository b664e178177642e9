"""Clean quotes kept up to date from batches of deliveries.

Every batch is typed, judged and written as plain Parquet files. What holds now is worked out when it is read: of each quote the
latest delivery counts, whichever batch brought it. So late rows and corrections need no rewriting of earlier batches, batches
may come in any order, and a batch that is written again after a stop changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pricecast.operators.insights import change_columns
from pricecast.operators.resample import monthly_price_bars
from pricecast.sources.quotes import CLEAN_COLUMNS, QUARANTINE_COLUMNS, RAW_COLUMNS, judged_quotes, latest_delivery

STORED_SCHEMA = (
    "quote_id bigint, series_id string, market string, date date, price double, received_at timestamp_ntz, "
    "producto string, source_file string, reason string"
)


@dataclass
class QuoteBatches:
    """A folder of quote batches."""

    spark: SparkSession
    root: str

    def add(self, raw_batch: DataFrame, batch_id: int) -> None:
        """Write a batch of raw delivered rows."""
        judged = judged_quotes(raw_batch.select(*RAW_COLUMNS)).select(*QUARANTINE_COLUMNS)
        judged.withColumn("received_at", F.col("received_at").cast("timestamp_ntz")).write.mode("append").parquet(f"{self.root}/batch={batch_id}")

    def latest(self) -> DataFrame:
        """The latest delivery of every quote; those that could not be read have a ``reason``."""
        try:
            stored = self.spark.read.schema(STORED_SCHEMA).parquet(self.root)
        except AnalysisException as error:
            # A folder without any batch is empty; any other trouble must not pass for that.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = self.spark.createDataFrame([], STORED_SCHEMA)
        return latest_delivery(stored.select(*QUARANTINE_COLUMNS))

    def clean(self) -> DataFrame:
        """The clean quotes table."""
        return self.latest().filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Counted quotes with an empty product or unreadable date or price."""
        return self.latest().filter(F.col("reason").isNotNull())

    def bars(self) -> DataFrame:
        """Monthly price bars of the clean quotes."""
        return monthly_price_bars(self.clean())


def alerts_from_bars(bars: DataFrame, threshold_pct: float = 3.0) -> DataFrame:
    """Every month that has an earlier month in its series, compared with it."""
    w = Window.partitionBy("series_id").orderBy("period")
    prev = bars.select("series_id", "period", "price", F.lag("price", 1).over(w).alias("previous_price"))
    with_prev = prev.filter(F.col("previous_price").isNotNull())
    return with_prev.select(
        "series_id", "period", "price", "previous_price",
        *change_columns(F.col("price"), F.col("previous_price"), threshold_pct),
    )
