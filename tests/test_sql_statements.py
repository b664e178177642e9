"""Every job with an SQL statement of its result returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from pricecast.operators import sql as osql
from pricecast.plans import jobs
from pricecast.plans import sql as psql
from pricecast.sources import sql as ssql
from tests.conftest import assert_same_rows, duck_query

# (job, SQL statement, key columns, relative tolerance)
CASES = {
    "price_revisions": (jobs.price_revisions, osql.PRICE_REVISIONS_SQL, ["series_id", "period"], 1e-9),
    "price_outliers": (jobs.price_outliers, osql.PRICE_OUTLIERS_SQL, ["quote_id"], 1e-9),
    "price_risk": (jobs.price_risk, osql.PRICE_RISK_SQL, ["series_id", "currency", "months"], 1e-9),
    "harvest_and_prices": (jobs.harvest_and_prices, osql.HARVEST_AND_PRICES_SQL, ["crop", "season"], 1e-9),
    "ingest_quotes": (jobs.ingest_quotes, ssql.CLEAN_QUOTES_SQL, ["quote_id"], 1e-12),
    "filter_product": (jobs.filter_product, ssql.MAIZE_QUOTES_SQL, ["quote_id"], 1e-12),
    "clean_dates": (jobs.clean_dates, ssql.DATE_READINGS_SQL, ["fecha"], 0),
    "clean_prices": (jobs.clean_prices, ssql.PRICE_READINGS_SQL, ["precio"], 1e-12),
    "drop_empty_rows": (jobs.drop_empty_rows, ssql.CLIMATE_WITHOUT_BLANK_ROWS_SQL, [], 1e-12),
    "ingest_fx_rates": (jobs.ingest_fx_rates, ssql.DAILY_RATES_SQL, ["date"], 1e-12),
    "ingest_cpi": (jobs.ingest_cpi, ssql.MONTHLY_CPI_SQL, ["period"], 1e-12),
    "monthly_price_bars": (jobs.monthly_price_bars, osql.MONTHLY_PRICE_BARS_SQL, ["series_id", "period"], 1e-9),
    "monthly_covariate_bars": (jobs.monthly_covariate_bars, osql.MONTHLY_FX_BARS_SQL, ["period"], 1e-9),
    "build_monthly_panel": (jobs.build_monthly_panel, osql.MONTHLY_PANEL_SQL, ["series_id", "period"], 1e-9),
    "resample_mean": (jobs.resample_mean, osql.DENSE_MONTHLY_MEANS_SQL, ["series_id", "period"], 1e-9),
    "calendar_features": (jobs.calendar_features, osql.CALENDAR_FEATURES_SQL, ["series_id", "period"], 1e-9),
    "price_lags": (jobs.price_lags, osql.PRICE_LAGS_SQL, ["series_id", "period"], 1e-9),
    "trailing_window_stats": (jobs.trailing_window_stats, osql.TRAILING_WINDOW_STATS_SQL, ["series_id", "period"], 1e-7),
    "capped_returns": (jobs.capped_returns, osql.CAPPED_RETURNS_SQL, ["series_id", "period"], 1e-7),
    "covariate_features": (jobs.covariate_features, osql.COVARIATE_FEATURES_SQL, ["series_id", "period"], 1e-7),
    "regime_features": (jobs.regime_features, osql.REGIME_FEATURES_SQL, ["series_id", "period"], 1e-7),
    "winsorize_features": (jobs.winsorize_features, osql.WINSORIZED_PANEL_SQL, ["series_id", "period"], 1e-9),
    "impute_median": (jobs.impute_median, osql.MEDIAN_FILLED_PANEL_SQL, ["series_id", "period"], 1e-9),
    "fill_forward_backward": (jobs.fill_forward_backward, osql.FILLED_FX_SQL, ["series_id", "period"], 1e-9),
    "last_months": (jobs.last_months, osql.LAST_SIXTY_MONTHS_SQL, ["series_id", "period"], 1e-9),
    "recent_history": (jobs.recent_history, osql.LAST_SIXTY_ROWS_SQL, ["series_id", "period"], 1e-9),
    "price_alerts": (jobs.price_alerts, osql.LATEST_MOVE_ALERTS_SQL, ["series_id"], 1e-9),
    "return_volatility": (jobs.return_volatility, osql.RETURN_VOLATILITY_SQL, ["series_id"], 1e-7),
    "data_diagnostics": (jobs.data_diagnostics, osql.PANEL_DIAGNOSTICS_SQL, ["series_id"], 1e-9),
    "real_price_panel": (jobs.real_price_panel, osql.REAL_PRICES_SQL, ["series_id", "period"], 1e-9),
    "market_basis": (jobs.market_basis, osql.MARKET_BASIS_SQL, ["series_id", "market", "period"], 1e-9),
    "first_last_year_change": (jobs.first_last_year_change, osql.FIRST_LAST_YEAR_SQL, ["series_id"], 1e-9),
    "seasonal_profile": (jobs.seasonal_profile, osql.SEASONAL_PROFILE_SQL, ["series_id", "month"], 1e-9),
    "seasonal_extremes": (jobs.seasonal_extremes, osql.SEASONAL_EXTREMES_SQL, ["series_id"], 1e-9),
    "linear_trend": (jobs.linear_trend, osql.MONTHLY_TREND_SQL, ["series_id"], 1e-7),
    "pair_correlation": (jobs.pair_correlation, osql.PRICE_CORRELATIONS_SQL, ["series_id"], 1e-7),
    "pair_regression": (jobs.pair_regression, osql.PRICE_ON_FX_SQL, ["series_id"], 1e-6),
    "smoothed_volatility": (jobs.smoothed_volatility, osql.SMOOTHED_SPREAD_SQL, ["series_id", "period"], 1e-9),
    "distinct_markets": (jobs.distinct_markets, osql.SERIES_MARKETS_SQL, ["series_id", "market"], 0),
    "market_stats": (jobs.market_stats, osql.MARKET_STATS_SQL, ["series_id", "market"], 1e-9),
    "price_histogram": (jobs.price_histogram, osql.PRICE_HISTOGRAM_SQL, ["series_id", "bin"], 1e-9),
    "box_stats": (jobs.box_stats, osql.BOX_STATS_SQL, ["series_id", "market"], 1e-9),
    "latest_snapshot": (jobs.latest_snapshot, osql.LATEST_SNAPSHOT_SQL, ["series_id"], 1e-12),
    "quote_quality_report": (jobs.quote_quality_report, osql.QUOTE_QUALITY_SQL, ["source_file"], 0),
    "duplicate_quote_report": (jobs.duplicate_quote_report, osql.DUPLICATE_QUOTES_SQL, ["series_id", "market", "date", "price"], 0),
    "late_arrival_report": (jobs.late_arrival_report, osql.LATE_ARRIVALS_SQL, ["series_id", "period"], 0),
    "describe_numeric": (jobs.describe_numeric, osql.SIDE_TABLE_SUMMARY_SQL, ["table_name", "column_name"], 1e-9),
    "top_values": (jobs.top_values, osql.SIDE_TABLE_TOP_VALUES_SQL, ["table_name", "column_name", "rank"], 0),
    "stream_price_alerts": (jobs.stream_price_alerts, osql.MONTHLY_MOVE_ALERTS_SQL, ["series_id", "period"], 1e-9),
    "market_insights": (jobs.market_insights, osql.SERIES_INSIGHTS_SQL, ["series_id"], 1e-7),
    "table_overview": (jobs.table_overview, osql.TABLE_OVERVIEW_SQL, ["table_name"], 0),
    "chronological_split": (jobs.chronological_split, psql.CHRONOLOGICAL_SPLIT_SQL, ["series_id", "period"], 0),
    "evaluate_models": (jobs.evaluate_models, psql.BASELINE_METRICS_SQL, ["series_id", "model"], 1e-7),
    "residual_stats": (jobs.residual_stats, psql.BASELINE_RESIDUALS_SQL, ["series_id", "model"], 1e-7),
    "absolute_errors": (jobs.absolute_errors, psql.BASELINE_ABSOLUTE_ERRORS_SQL, ["series_id", "model", "period"], 1e-9),
    "pick_champion": (jobs.pick_champion, psql.BASELINE_CHAMPION_SQL, ["series_id"], 1e-7),
    "grade_models": (jobs.grade_models, psql.BASELINE_GRADES_SQL, ["series_id", "model"], 0),
    "model_leaderboard": (jobs.model_leaderboard, psql.BASELINE_LEADERBOARD_SQL, ["series_id", "model"], 1e-6),
    "compare_predictions": (jobs.compare_predictions, psql.BASELINE_COMPARISON_SQL, ["series_id", "period"], 1e-9),
    "prediction_interval": (jobs.prediction_interval, psql.STANDIN_INTERVALS_SQL, ["series_id", "step"], 1e-9),
    "change_vs_latest": (jobs.change_vs_latest, psql.STANDIN_CHANGE_SQL, ["series_id", "step"], 1e-9),
    "forecast_timeline": (jobs.forecast_timeline, psql.STANDIN_TIMELINE_SQL, ["series_id", "period", "origin"], 1e-9),
    "export_reports": (jobs.export_reports, psql.STANDIN_RECORDS_SQL, ["series_id", "step"], 1e-6),
    "backtest_rolling_origin": (jobs.backtest_rolling_origin, psql.STANDIN_BACKTEST_SQL, ["series_id", "h"], 1e-9),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql_statement(spark, small_dir, odd_dir, name, which):
    job, sql, key, rel = CASES[name]
    folder = small_dir if which == "small" else odd_dir
    expected = duck_query(folder, sql)
    assert_same_rows(job(spark, folder), expected, key, rel=rel, abs_tol=max(rel, 1e-12))
