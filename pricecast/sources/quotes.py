"""Board quotes: from raw delivered rows to typed, deduplicated clean quotes.

A delivered row can be a re-delivery (an exact repeat), a correction (same
``quote_id``, later ``received_at``, new price) or a fresh quote. Only the
latest delivery of each ``quote_id`` counts. Counted rows whose product is
empty or whose date or price cannot be read go to a quarantine table with a
reason; the rest are clean quotes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.functions.columns import (
    board_date_parts,
    date_from_parts,
    normalize_text,
    parse_board_date,
    parse_board_price,
    price_from_run,
    price_run,
)

CLEAN_COLUMNS = ("quote_id", "series_id", "market", "date", "price", "received_at")

RAW_COLUMNS = ("quote_id", "fecha", "mercado", "producto", "precio", "source_file", "received_at")


def latest_delivery(raw: DataFrame, key: str = "quote_id", order: str = "received_at") -> DataFrame:
    """Keep, for each ``key``, the row with the greatest ``order``.

    Rows equal in key and order are copies, so any of them will do. This is
    a hash aggregate with a map-side partial step: each task keeps one
    candidate per key before the shuffle.
    """
    others = [c for c in raw.columns if c not in (key,)]
    picked = raw.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def type_quotes(raw: DataFrame, keep_raw: bool = True) -> DataFrame:
    """Read product, date and price of delivered rows under the board's rules.

    Reading is row by row, so it can run before deduplication; the shuffle
    then carries the narrow typed columns instead of the raw texts. With
    ``keep_raw`` the raw product and the source file name are kept too.
    """
    # Matched once per row here, then turned into values in the next
    # projection, so no regular expression runs twice for one row.
    extra = ["producto", "source_file"] if keep_raw else []
    staged = raw.select(
        "quote_id",
        "received_at",
        normalize_text("producto").alias("series_id"),
        F.col("mercado").alias("market"),
        board_date_parts("fecha").alias("_date_parts"),
        price_run("precio").alias("_price_run"),
        *extra,
    )
    return staged.select(
        "quote_id",
        "series_id",
        "market",
        date_from_parts("_date_parts").alias("date"),
        price_from_run("_price_run").alias("price"),
        "received_at",
        *extra,
    )


def _faults(typed: DataFrame) -> DataFrame:
    empty = F.col("series_id").isNull() | (F.col("series_id") == "")
    reasons = F.concat_ws(
        ",",
        F.when(empty, F.lit("empty_product")),
        F.when(F.col("date").isNull(), F.lit("bad_date")),
        F.when(F.col("price").isNull(), F.lit("bad_price")),
    )
    return typed.withColumn("reason", F.when(reasons != "", reasons))


QUARANTINE_COLUMNS = (
    "quote_id", "series_id", "market", "date", "price", "received_at", "producto", "source_file", "reason",
)


@dataclass
class IngestedQuotes:
    """Result of :func:`ingest_quotes`: clean rows, quarantined rows, counts."""

    clean: DataFrame
    quarantine: DataFrame
    counts: DataFrame
    judged: DataFrame
    raw: DataFrame


def judged_quotes(raw: DataFrame, keep_raw: bool = True) -> DataFrame:
    """Counted rows (latest delivery per id), typed, with a fault ``reason``.

    Rows equal in ``quote_id`` and ``received_at`` are copies, so typing
    before or after picking the latest delivery gives the same rows.
    """
    return _faults(latest_delivery(type_quotes(raw, keep_raw)))


def ingest_quotes(raw: DataFrame) -> IngestedQuotes:
    """Type and deduplicate raw quotes.

    ``clean`` has one row per counted quote with a non-empty series, a
    readable date and a readable price. ``quarantine`` holds the other
    counted rows with a comma-separated ``reason``. ``counts`` is one row with
    rows read, repeated, corrected, kept and quarantined.
    """
    judged = judged_quotes(raw)
    clean = judged.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    quarantine = judged.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    counts = ingest_counts(raw, judged)
    return IngestedQuotes(clean=clean, quarantine=quarantine, counts=counts, judged=judged, raw=raw)


def clean_quotes(raw: DataFrame) -> DataFrame:
    """Only the clean quotes of :func:`ingest_quotes`, reading no more than they need."""
    judged = judged_quotes(raw, keep_raw=False)
    return judged.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def ingest_counts(raw: DataFrame, judged: DataFrame) -> DataFrame:
    """Rows read, exact repeats, superseded corrections, kept and quarantined."""
    versions = raw.groupBy("quote_id", "received_at").agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy("quote_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    delivered = per_key.agg(
        F.sum("rows").alias("rows_read"),
        (F.sum("rows") - F.sum("versions")).alias("rows_repeated"),
        (F.sum("versions") - F.count(F.lit(1))).alias("rows_corrected"),
    )
    outcome = judged.agg(
        F.count_if(F.col("reason").isNull()).alias("rows_kept"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_quarantined"),
    )
    # Both sides are global aggregates of exactly one row each.
    return delivered.crossJoin(outcome)


def write_ingested(result: IngestedQuotes, folder: str) -> dict[str, str]:
    """Write clean, quarantine and counts tables under ``folder``.

    The judged rows are computed once and staged; the clean and quarantine
    tables are then split from the staged copy.
    """
    spark = result.clean.sparkSession
    paths = {name: f"{folder}/{name}" for name in ("clean_quotes", "quarantine", "ingest_counts")}
    result.judged.write.mode("overwrite").parquet(f"{folder}/_judged")
    judged = spark.read.parquet(f"{folder}/_judged")
    judged.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(
        paths["clean_quotes"]
    )
    judged.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
        paths["quarantine"]
    )
    ingest_counts(result.raw, judged).write.mode("overwrite").parquet(paths["ingest_counts"])
    return paths


def filter_product(raw: DataFrame, pattern: str = "maiz") -> DataFrame:
    """Clean quotes whose counted raw ``producto`` matches ``pattern`` (case ignored).

    Accents are not folded and a null product never matches.
    """
    judged = judged_quotes(raw)
    keep = F.col("reason").isNull() & product_matches(F.col("producto"), pattern)
    return judged.filter(keep).select(*CLEAN_COLUMNS)


def product_matches(producto: Column, pattern: str) -> Column:
    """Case-insensitive search of ``pattern`` anywhere in the text."""
    return F.coalesce(producto.rlike("(?iu)" + pattern), F.lit(False))


def distinct_dates(raw: DataFrame) -> DataFrame:
    """Every distinct non-null date text with its reading."""
    texts = raw.select("fecha").filter(F.col("fecha").isNotNull()).distinct()
    return texts.select("fecha", parse_board_date("fecha").alias("date"))


def distinct_prices(raw: DataFrame) -> DataFrame:
    """Every distinct non-null price text with its reading."""
    texts = raw.select("precio").filter(F.col("precio").isNotNull()).distinct()
    return texts.select("precio", parse_board_price("precio").alias("price"))


def sort_by_time(clean: DataFrame) -> DataFrame:
    """Quotes ordered by series and date, undated rows last (for output only)."""
    return clean.orderBy(F.col("series_id"), F.col("date").asc_nulls_last())
