"""Loading named Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "market_quotes",
    "feed_lines",
    "fx_rates",
    "cpi_index",
    "crop_stats",
    "climate_normals",
    "scenarios",
    "forecast_requests",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
