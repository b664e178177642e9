"""Typed inputs derived from a folder of raw tables.

Each property is a lazy DataFrame; a job composes the ones it needs and Spark
plans the whole job at once, pruning columns and reusing shared exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pricecast.operators.evaluate import baseline_predictions, chronological_split, residual_stats, to_long, BASELINE_MODELS
from pricecast.operators.resample import (
    build_monthly_panel,
    monthly_covariate_bars,
    monthly_mean_covariate,
    resample_mean,
)
from pricecast.sources.covariates import ingest_cpi, ingest_fx_rates
from pricecast.sources.quotes import clean_quotes, ingest_quotes, judged_quotes
from pricecast.sources.tables import read_table


class Inputs:
    """Raw tables of one folder and the clean tables every job starts from."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def judged(self) -> DataFrame:
        """Counted quote rows with fault reasons."""
        return judged_quotes(self.raw("market_quotes"))

    @cached_property
    def ingested(self):
        return ingest_quotes(self.raw("market_quotes"))

    @cached_property
    def clean(self) -> DataFrame:
        """Clean quotes: ``quote_id, series_id, market, date, price, received_at``."""
        return clean_quotes(self.raw("market_quotes"))

    @cached_property
    def rates(self) -> DataFrame:
        """Daily exchange rates: ``date, rate, used_fallback``."""
        return ingest_fx_rates(self.raw("fx_rates"))

    @cached_property
    def fx_bars(self) -> DataFrame:
        return monthly_covariate_bars(self.rates)

    @cached_property
    def fx_monthly(self) -> DataFrame:
        """Monthly mean of daily rates: ``period, rate``."""
        return monthly_mean_covariate(self.rates)

    @cached_property
    def cpi(self) -> DataFrame:
        return ingest_cpi(self.raw("cpi_index"))

    @cached_property
    def panel(self) -> DataFrame:
        return build_monthly_panel(self.clean, self.fx_bars)

    @cached_property
    def dense(self) -> DataFrame:
        return resample_mean(self.clean)

    @cached_property
    def split_panel(self) -> DataFrame:
        return chronological_split(self.panel)

    @cached_property
    def baseline_wide(self) -> DataFrame:
        return baseline_predictions(self.split_panel)

    @cached_property
    def baseline_long(self) -> DataFrame:
        return to_long(self.baseline_wide, BASELINE_MODELS)

    @cached_property
    def baseline_residuals(self) -> DataFrame:
        return residual_stats(self.baseline_long)
