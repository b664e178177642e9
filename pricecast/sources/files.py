"""Readers for delivered files: CSV with a header, ';'-separated quotes, raw text lines.

The raw-lines reader keeps every line's bytes, so the per-file encoding
decision of :mod:`pricecast.sources.feed` can be made on the original bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricecast.sources.feed import FIELDS


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Comma-separated text with a header; types are inferred only without a schema."""
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def scan_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Quote files read by position as four text fields; a header line stays as data."""
    schema = StructType([StructField(n, StringType()) for n in FIELDS])
    return spark.read.option("header", False).option("sep", sep).schema(schema).csv(path)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_id, file_name, line_no, raw``: every line of every file, as bytes.

    Spark's text reader hands on the bytes of a line as they are, so a file of any size is read in several tasks. Lines are
    numbered within each task's part of a file, and then moved by the number of lines in the parts before it.
    Line ends (``\\n`` or ``\\r\\n``) are removed.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_part"),
        F.monotonically_increasing_id().alias("_order"), F.col("value").cast("binary").alias("raw"),
    )
    part = Window.partitionBy("file_name", "_part")
    earlier = Window.partitionBy("file_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lines.groupBy("file_name", "_part").count().select("file_name", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    numbered = lines.withColumn("_n", F.row_number().over(part.orderBy("_order"))).join(offsets, ["file_name", "_part"])
    line_no = (F.col("_before") + F.col("_n")).cast("int")
    whole = F.when(F.substring("raw", -1, 1) == F.lit(b"\r"), F.substring(F.col("raw"), F.lit(1), F.length("raw") - 1)).otherwise(F.col("raw"))
    return numbered.select(F.xxhash64("file_name", line_no).alias("line_id"), "file_name", line_no.alias("line_no"), whole.alias("raw"))
