"""Exchange-rate and price-index feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.functions.columns import month_end, parse_iso_date
from pricecast.sources.quotes import latest_delivery


def coalesce_rate(primary: str, fallback: str):
    """The main rate, else the fallback rate; ``used_fallback`` marks the second case."""
    rate = F.coalesce(F.col(primary), F.col(fallback))
    used = F.col(primary).isNull() & F.col(fallback).isNotNull()
    return rate, used


def ingest_fx_rates(
    raw: DataFrame,
    primary: str = "dolar_estadounidense",
    fallback: str = "dolar_oficial_venta",
) -> DataFrame:
    """One exchange rate per day: ``date, rate, used_fallback``.

    The latest publication of a day wins and exact repeats count once. The
    main rate falls back to the official selling rate where it is null.
    """
    typed = raw.select(
        parse_iso_date("indice_tiempo").alias("date"), primary, fallback, "published_at"
    ).filter(F.col("date").isNotNull())
    latest = latest_delivery(typed, key="date", order="published_at")
    rate, used = coalesce_rate(primary, fallback)
    return latest.select("date", rate.alias("rate"), used.alias("used_fallback"))


def ingest_cpi(
    raw: DataFrame,
    level: str = "ipc_ng_nacional",
    change: str = "ipc_ng_nacional_tasa_variacion_mensual",
) -> DataFrame:
    """Monthly index labelled by month end: ``period, cpi, cpi_change_pct``."""
    return raw.select(
        month_end(parse_iso_date("indice_tiempo")).alias("period"),
        F.col(level).alias("cpi"),
        F.col(change).alias("cpi_change_pct"),
    ).filter(F.col("period").isNotNull())
