"""One job per report or table, each a function of ``(spark, folder)``.

``folder`` holds the raw Parquet tables (``market_quotes``, ``fx_rates``,
``cpi_index``, ...). Each job composes the typed inputs and operators it
needs and returns its result as a DataFrame; jobs whose output is a stored
table also write it under the session's shared storage folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators import cleaning, evaluate, features, harvest, insights, monitoring, names, profile, resample
from pricecast.plans import baseline
from pricecast.plans import forecast as fc
from pricecast.plans import reports, training
from pricecast.plans.registry import train_and_store, trained_alone, trained_for, trained_panel
from pricecast.plans.inputs import Inputs
from pricecast.sources import feed, quotes
from pricecast.sources.storage import new_run_dir
from pricecast.sources.tables import RAW_TABLES
from pricecast.streaming.quotes import run_quote_ingest
from pricecast.streaming.store import QuoteBatches, alerts_from_bars

SIDE_TEXT_COLUMNS = {
    "crop_stats": ("campania", "provincia", "departamento", "cultivo"),
    "climate_normals": ("estacion", "variable"),
}


# --- ingestion ---------------------------------------------------------------


def ingest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean quotes, quarantine and counts; return the stored clean table."""
    result = Inputs(spark, folder).ingested
    paths = quotes.write_ingested(result, new_run_dir(spark, "ingest_quotes"))
    return spark.read.parquet(paths["clean_quotes"])


def ingest_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode delivered text files and split their lines into quote fields."""
    decoded = feed.ingest_feed_files(Inputs(spark, folder).raw("feed_lines"))
    out = new_run_dir(spark, "ingest_feed_files")
    decoded.lines.write.mode("overwrite").parquet(f"{out}/lines")
    decoded.file_counts.write.mode("overwrite").parquet(f"{out}/file_counts")
    return spark.read.parquet(f"{out}/lines")


def feed_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered text file: the encoding chosen, its lines and the short lines dropped."""
    return feed.ingest_feed_files(Inputs(spark, folder).raw("feed_lines")).file_counts


def quarantined_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Counted quotes that failed validation, with the raw product, file and reasons."""
    return Inputs(spark, folder).ingested.quarantine


def ingest_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the daily exchange-rate table."""
    out = f"{new_run_dir(spark, 'ingest_fx_rates')}/rates"
    Inputs(spark, folder).rates.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ingest_cpi(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the monthly price-index table."""
    out = f"{new_run_dir(spark, 'ingest_cpi')}/cpi"
    Inputs(spark, folder).cpi.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def filter_product(spark: SparkSession, folder: str, pattern: str = "maiz") -> DataFrame:
    """Clean quotes whose raw product text matches ``pattern``, case ignored."""
    return quotes.filter_product(Inputs(spark, folder).raw("market_quotes"), pattern)


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct quote-date text and its reading."""
    return quotes.distinct_dates(Inputs(spark, folder).raw("market_quotes"))


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct price text and its reading."""
    return quotes.distinct_prices(Inputs(spark, folder).raw("market_quotes"))


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Climate normals without fully blank rows."""
    return cleaning.drop_empty_rows(Inputs(spark, folder).raw("climate_normals"))


# --- monthly roll-ups ----------------------------------------------------------


def build_monthly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the monthly panel: price statistics with FX attached."""
    out = f"{new_run_dir(spark, 'monthly_panel')}/panel"
    Inputs(spark, folder).panel.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def monthly_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price statistics per series across all markets."""
    return resample.monthly_price_bars(Inputs(spark, folder).clean)


def approx_monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly median and quartiles with bounded rank error."""
    return resample.approx_monthly_bars(Inputs(spark, folder).clean)


def monthly_covariate_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly FX level, volatility and range on a gap-free calendar."""
    return Inputs(spark, folder).fx_bars


def resample_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean price per series on a dense calendar."""
    return Inputs(spark, folder).dense


# --- features and cleaning -----------------------------------------------------


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """The panel with the forty candidate features."""
    return features.add_features(Inputs(spark, folder).panel)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar, cyclical, season and time-index columns of each panel row."""
    return features.calendar_features(Inputs(spark, folder).panel)


def price_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Price 1, 2, 3, 6 and 12 panel rows earlier, per series."""
    names = tuple(f"lag_{k}" for k in features.LAGS)
    return features.feature_slice(Inputs(spark, folder).panel, names)


def trailing_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing mean, spread and range position over the previous 3, 6 and 12 rows."""
    names = tuple(f"{s}_{w}" for w in features.WINDOWS for s in ("ma", "std", "position"))
    return features.feature_slice(Inputs(spark, folder).panel, names)


def capped_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Capped returns over 1, 3 and 12 rows and capped momentum against the 3-row mean."""
    names = ("return_1", "return_3", "return_12", "momentum")
    return features.feature_slice(Inputs(spark, folder).panel, names)


def covariate_features(spark: SparkSession, folder: str) -> DataFrame:
    """FX return, trailing FX mean, price-to-FX ratio and its trailing mean."""
    names = ("fx_return", "fx_ma", "fx_ratio", "fx_ratio_ma")
    return features.feature_slice(Inputs(spark, folder).panel, names)


def regime_features(spark: SparkSession, folder: str) -> DataFrame:
    """Volatility regime, trend strength and bull flag per panel row."""
    names = ("vol_ma", "vol_ratio", "trend", "bull")
    return features.feature_slice(Inputs(spark, folder).panel, names)


def _winsorized_panel(panel: DataFrame) -> DataFrame:
    typed = panel.withColumn("n_quotes", F.col("n_quotes").cast("double"))
    return cleaning.winsorize(typed, cleaning.PANEL_MEASURES)


def winsorize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Panel measures clamped to their per-series 0.1% and 99.9% quantiles."""
    return _winsorized_panel(Inputs(spark, folder).panel)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Winsorized panel with gaps filled by per-series medians."""
    return cleaning.impute_median(_winsorized_panel(Inputs(spark, folder).panel), cleaning.PANEL_MEASURES)


def fill_forward_backward(spark: SparkSession, folder: str) -> DataFrame:
    """FX columns of the panel filled forward, then backward."""
    cols = ("fx", "fx_volatility", "fx_range")
    panel = Inputs(spark, folder).panel.select("series_id", "period", *cols)
    return cleaning.fill_forward_backward(panel, cols)


# --- profiles --------------------------------------------------------------------


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, column names and fully blank rows of every raw table."""
    inputs = Inputs(spark, folder)
    return profile.table_overview({name: inputs.raw(name) for name in RAW_TABLES})


def _side_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    inputs = Inputs(spark, folder)
    return {name: inputs.raw(name) for name in ("crop_stats", "climate_normals")}


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, spread, extremes and exact quartiles of side-table numeric columns."""
    return profile.describe_numeric(_side_tables(spark, folder))


def describe_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As describe_numeric, with sketch quartiles of bounded rank error."""
    return profile.describe_numeric(_side_tables(spark, folder), approx=True)


def top_values(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k most frequent values of each side-table text column."""
    return profile.top_values(SIDE_TEXT_COLUMNS, _side_tables(spark, folder), k)


def distinct_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Markets quoting each series, with quote counts."""
    return profile.distinct_markets(Inputs(spark, folder).clean)


def market_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quote count, mean and spread of price per series and market."""
    return profile.market_stats(Inputs(spark, folder).clean)


def price_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Equal-width price histogram per series, empty bins kept."""
    return profile.price_histogram(Inputs(spark, folder).clean, bins)


def box_stats(spark: SparkSession, folder: str, ceiling: float = 500.0) -> DataFrame:
    """Box-plot statistics of price per series and market below a ceiling."""
    return profile.box_stats(Inputs(spark, folder).clean, ceiling)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest quote, all-time range and count per series, with the latest FX rate."""
    inputs = Inputs(spark, folder)
    return profile.latest_snapshot(inputs.clean, inputs.rates)


def quote_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: counted quotes, faults by kind and quotes kept."""
    return profile.quote_quality_report(Inputs(spark, folder).judged)


def duplicate_quote_report(spark: SparkSession, folder: str) -> DataFrame:
    """The same quote posted under several ids."""
    return profile.duplicate_quote_report(Inputs(spark, folder).clean)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes per series and month that arrived after the month closed, and how late."""
    return profile.late_arrival_report(Inputs(spark, folder).clean)


def approx_market_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct markets per series and month from a theta sketch."""
    return profile.approx_market_counts(Inputs(spark, folder).clean)


# --- insights --------------------------------------------------------------------


def first_last_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price of each series' first and last twelve calendar months and the change."""
    return insights.first_last_year_change(Inputs(spark, folder).dense)


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean quoted price per series and calendar month of the year."""
    return insights.seasonal_profile(Inputs(spark, folder).clean)


def seasonal_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Dearest and cheapest calendar month of each series."""
    return insights.seasonal_extremes(insights.seasonal_profile(Inputs(spark, folder).clean))


def linear_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares slope of monthly mean price per month step."""
    return insights.linear_trend(Inputs(spark, folder).dense)


def pair_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of monthly mean price with monthly FX and with the price index."""
    inputs = Inputs(spark, folder)
    return insights.pair_correlation(inputs.dense, inputs.fx_monthly, inputs.cpi)


def pair_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of monthly mean price on monthly FX."""
    inputs = Inputs(spark, folder)
    return insights.pair_regression(inputs.dense, inputs.fx_monthly)


def smoothed_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Within-month price spread on the dense calendar and its three-month mean."""
    return insights.smoothed_volatility(Inputs(spark, folder).clean)


def last_months(spark: SparkSession, folder: str, months: int = 60) -> DataFrame:
    """Panel rows within the last ``months`` calendar months of each series."""
    panel = Inputs(spark, folder).panel
    return insights.last_months(panel, months).select("series_id", "period", "price", "n_quotes")


def recent_history(spark: SparkSession, folder: str, rows: int = 60) -> DataFrame:
    """The last ``rows`` panel rows of each series."""
    panel = Inputs(spark, folder).panel
    return insights.recent_history(panel, rows).select("series_id", "period", "price", "fx")


def price_alerts(spark: SparkSession, folder: str, threshold_pct: float = 3.0) -> DataFrame:
    """Latest month-on-month move per series, flagged beyond a threshold."""
    return insights.price_alerts(Inputs(spark, folder).panel, threshold_pct)


def return_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of uncapped month-to-month returns and the latest price per series."""
    return insights.return_volatility(Inputs(spark, folder).panel)


def data_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, span, null cells and price summary of each series' panel."""
    return insights.data_diagnostics(Inputs(spark, folder).panel)


def real_price_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly prices deflated by the price index and converted to dollars."""
    inputs = Inputs(spark, folder)
    return insights.real_price_panel(inputs.panel, inputs.cpi)


def market_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Each market's monthly median against the series' all-market median."""
    inputs = Inputs(spark, folder)
    return insights.market_basis(inputs.clean, inputs.panel)


def market_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return one insight row per series."""
    inputs = Inputs(spark, folder)
    result = insights.market_insights(
        inputs.clean,
        insights.linear_trend(inputs.dense),
        insights.seasonal_extremes(insights.seasonal_profile(inputs.clean)),
        insights.pair_correlation(inputs.dense, inputs.fx_monthly, inputs.cpi),
    )
    out = f"{new_run_dir(spark, 'market_insights')}/insights"
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# --- splits, stand-in predictors and their evaluation ------------------------------


def chronological_split(spark: SparkSession, folder: str, test_size: float = 0.2) -> DataFrame:
    """Train or holdout label of each panel row, by time within its series."""
    panel = Inputs(spark, folder).panel
    return evaluate.chronological_split(panel, test_size).select("series_id", "period", "split")


def evaluate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the three stand-in predictors per series."""
    return evaluate.evaluate_models(Inputs(spark, folder).baseline_long)


def residual_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout residual spread, bias and count per series and stand-in predictor."""
    return Inputs(spark, folder).baseline_residuals


def absolute_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute error of each stand-in predictor for every holdout month."""
    return evaluate.absolute_errors(Inputs(spark, folder).baseline_long)


def _baseline_metrics(inputs: Inputs) -> DataFrame:
    return evaluate.evaluate_models(inputs.baseline_long)


def pick_champion(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' champion stand-in predictor."""
    return evaluate.pick_champion(_baseline_metrics(Inputs(spark, folder)))


def grade_models(spark: SparkSession, folder: str) -> DataFrame:
    """Grade of every stand-in predictor: champion, excellent, good or fair."""
    metrics = _baseline_metrics(Inputs(spark, folder))
    return evaluate.grade_models(metrics, evaluate.pick_champion(metrics))


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked, rounded leaderboard of the stand-in predictors per series."""
    metrics = _baseline_metrics(Inputs(spark, folder))
    return evaluate.model_leaderboard(metrics, evaluate.pick_champion(metrics))


def compare_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout actuals next to every stand-in prediction."""
    return evaluate.compare_predictions(Inputs(spark, folder).baseline_wide)


# --- stand-in forecasts and reports --------------------------------------------------


def _baseline_intervals(inputs: Inputs, horizon: int = 12, z: float = baseline.Z_95) -> DataFrame:
    forecast = baseline.baseline_forecast(inputs.panel, horizon)
    spread = inputs.baseline_residuals.filter(F.col("model") == "last_price")
    return baseline.prediction_interval(forecast, spread, z)


def prediction_interval(spark: SparkSession, folder: str, horizon: int = 12, z: float = baseline.Z_95) -> DataFrame:
    """Stand-in recursive forecast with widening 95% bounds."""
    return _baseline_intervals(Inputs(spark, folder), horizon, z)


def change_vs_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Percent gap between each stand-in forecast step and the latest price."""
    inputs = Inputs(spark, folder)
    return baseline.change_vs_latest(_baseline_intervals(inputs), inputs.panel)


def forecast_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Recent actual months stacked with stand-in forecast months."""
    inputs = Inputs(spark, folder)
    return baseline.forecast_timeline(inputs.panel, _baseline_intervals(inputs))


def export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write forecast records as JSON lines and return them."""
    records = baseline.report_records(_baseline_intervals(Inputs(spark, folder)))
    out = baseline.export_records(records, f"{new_run_dir(spark, 'export_reports')}/forecast")
    return spark.read.schema(records.schema).json(out)


def backtest_rolling_origin(spark: SparkSession, folder: str, max_h: int = 3) -> DataFrame:
    """Rolling-origin error of the stand-in recursion per series and horizon."""
    return baseline.backtest_rolling_origin(Inputs(spark, folder).panel, max_h)


# --- training and model-based outputs -------------------------------------------------


def build_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the model-ready training table."""
    out = f"{new_run_dir(spark, 'training_table')}/table"
    training.build_training_table(Inputs(spark, folder).panel).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Selection outcome for each of the forty candidates, on pooled train rows."""
    table = build_training_table(spark, folder)
    train = training.reclean_by_split(table, features.FEATURE_ORDER).filter(F.col("split") == "train")
    selection = training.select_features(train)
    return spark.createDataFrame(selection.to_rows(), training.SELECTION_SCHEMA)


def robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Panel measures scaled by pooled train-row medians and IQRs."""
    panel = Inputs(spark, folder).panel
    return training.robust_scale_panel(panel, cleaning.PANEL_MEASURES)


def _fit_one(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Predictions of one stored model for every training-table row."""
    trained = trained_alone(spark, folder, name)
    return trained.predictions.filter(F.col("model") == name).select(
        "series_id", "period", "split", "price", "prediction"
    )


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest predictions for every training-table row."""
    return _fit_one(spark, folder, "random_forest")


def fit_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted tree predictions for every training-table row."""
    return _fit_one(spark, folder, "boosted_trees")


def fit_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge regression predictions for every training-table row."""
    return _fit_one(spark, folder, "ridge")


def fit_lasso(spark: SparkSession, folder: str) -> DataFrame:
    """Lasso regression predictions for every training-table row."""
    return _fit_one(spark, folder, "lasso")


def fit_elastic_net(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net regression predictions for every training-table row."""
    return _fit_one(spark, folder, "elastic_net")


def fit_stochastic_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Subsampled gradient-boosted tree predictions for every training-table row."""
    return _fit_one(spark, folder, "stochastic_boosting")


def train_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train all six models, store them, and return per-series metrics."""
    trained, _ = train_and_store(spark, folder)
    return trained.metrics


def train_models_causal(spark: SparkSession, folder: str) -> DataFrame:
    """Train on leak-free features and train-only statistics; return metrics."""
    trained, _ = train_and_store(spark, folder, causal=True)
    return trained.metrics


def forecast_recursive(spark: SparkSession, folder: str, horizon: int = fc.DEFAULT_HORIZON) -> DataFrame:
    """Write and return champion forecasts 1..horizon months ahead."""
    trained, table = trained_for(spark, folder)
    result = fc.forecast_recursive(trained, table, horizon)
    out = f"{new_run_dir(spark, 'forecast')}/forecast"
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def score_history(spark: SparkSession, folder: str, rows: int = 60) -> DataFrame:
    """Champion predictions against actual prices for each series' last months."""
    trained, table = trained_for(spark, folder)
    return fc.score_history(trained, training.reclean_by_split(table, features.FEATURE_ORDER), rows)


def score_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Next-month prices under every scenario; rejected scenarios are written apart."""
    inputs = Inputs(spark, folder)
    trained, table = trained_for(spark, folder)
    vol = insights.return_volatility(trained_panel(spark, folder))
    results, rejected = fc.score_scenarios(trained, table, inputs.raw("scenarios"), vol)
    out = new_run_dir(spark, "scenarios")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    results.write.mode("overwrite").parquet(f"{out}/results")
    return spark.read.parquet(f"{out}/results")


def model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-series report: champion, its metrics, feature count, scaling and diagnostics."""
    trained, _ = trained_for(spark, folder, only=[])
    return fc.model_report(trained, insights.data_diagnostics(trained_panel(spark, folder)))


def serve_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return answers to the forecast requests table."""
    inputs = Inputs(spark, folder)
    trained, table = trained_for(spark, folder)
    # Requests are validated first; only accepted series are scored, and
    # only as far as the longest accepted horizon.
    judged = fc.validate_requests(inputs.raw("forecast_requests"), fc.champions(trained))
    judged = judged.persist()
    accepted = judged.filter(F.col("status") == "ok")
    longest = accepted.agg(F.max("horizon")).first()[0]
    if longest is None:
        forecast = spark.createDataFrame(
            [], "series_id string, step int, period date, prediction double, lower double, upper double"
        )
    else:
        forecast = fc.forecast_recursive(trained, table, int(longest), series=accepted)
    answers = fc.answer_requests(judged, forecast)
    out = f"{new_run_dir(spark, 'requests')}/responses"
    answers.write.mode("overwrite").parquet(out)
    judged.unpersist()
    return spark.read.parquet(out)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importance and rank of every feature in every trained model."""
    trained, _ = trained_for(spark, folder)
    return spark.createDataFrame(training.feature_importance(trained), training.IMPORTANCE_SCHEMA)


def top_importances(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """The most frequent champion's top features as shares of its total importance."""
    trained, _ = trained_for(spark, folder)
    imp = spark.createDataFrame(training.feature_importance(trained), training.IMPORTANCE_SCHEMA)
    return fc.top_importances(imp, trained.metrics, k)


# --- reports on the trained models ---------------------------------------------------------


def trained_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked, rounded and graded leaderboard of the six trained models per series."""
    return reports.trained_leaderboard(trained_for(spark, folder, only=[])[0])


def trained_holdout_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each holdout month's actual price beside every trained model's prediction and error."""
    return reports.holdout_comparison(trained_for(spark, folder, only=[])[0])


def publish_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Write one JSON record per series with its market figures and best model, and return the rows."""
    trained, table = trained_for(spark, folder, only=[])
    out = new_run_dir(spark, "publish_insights")
    reports.insights_with_models(market_insights(spark, folder), trained, table).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    reports.insight_records(rows).write.json(f"{out}/records")
    return rows


def forecast_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How often the champions' bounds hold the actual price, 1 to 12 months ahead."""
    trained, table = trained_for(spark, folder)
    return fc.forecast_coverage(trained, table)


def monitor_series(spark: SparkSession, folder: str) -> DataFrame:
    """Series with missed predictions, poor recent accuracy, a new market regime or missing months."""
    trained, _ = trained_for(spark, folder, causal=True, only=[])
    return monitoring.series_checks(trained_panel(spark, folder, causal=True), reports.champion_predictions(trained))


def plan_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """When to buy what is needed in each of the next twelve months."""
    forecast = forecast_recursive(spark, folder, fc.MAX_HORIZON)
    return reports.plan_purchases(trained_panel(spark, folder), forecast)


def scenario_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Scenarios that name inputs no feature has, with the unknown names."""
    unknown = fc.unknown_scenario_inputs(Inputs(spark, folder).raw("scenarios"))
    return unknown.select("scenario", F.sort_array(F.array_distinct("unknown")).alias("unknown_names"))


# --- data checks --------------------------------------------------------------------------


def load_feed_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quotes of delivered text files, and all other lines with their faults; return the quotes."""
    out = new_run_dir(spark, "feed_quotes")
    feed.judged_feed_quotes(Inputs(spark, folder).raw("feed_lines")).write.parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    lines.filter("size(faults) > 0").select("line_id", "file_name", "line_no", "text", "faults").write.parquet(f"{out}/quarantine")
    lines.filter("size(faults) = 0").select("line_id", "file_name", "series_id", "market", "date", "price").write.parquet(f"{out}/quotes")
    return spark.read.parquet(f"{out}/quotes")


def unify_names(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return one name for all spellings of each product and market; write the clean quotes under these names."""
    judged = Inputs(spark, folder).judged
    out = new_run_dir(spark, "unify_names")
    names.common_names(judged).write.parquet(f"{out}/names")
    found = spark.read.parquet(f"{out}/names")
    names.with_common_names(judged, found).write.parquet(f"{out}/quotes")
    return found


def price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How far each monthly price has moved since its month closed."""
    return monitoring.price_revisions(Inputs(spark, folder).raw("market_quotes"))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes priced far from the others of their series and month."""
    return monitoring.price_outliers(Inputs(spark, folder).clean)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature's holdout values lie from its training values."""
    return monitoring.feature_drift(Inputs(spark, folder).panel)


def price_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How much each series rose within one to twelve months in the past."""
    return monitoring.price_risk(Inputs(spark, folder).panel)


def harvest_and_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each crop's harvests beside the dollar prices of the months after them."""
    inputs = Inputs(spark, folder)
    return harvest.harvest_and_prices(inputs.raw("crop_stats"), inputs.clean, inputs.fx_bars)


# --- incremental ingestion ----------------------------------------------------------------

UPSERT_CUTOFF = "2020-01-01 00:00:00"


def upsert_clean_quotes(spark: SparkSession, folder: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Keep deliveries before ``cutoff`` as a first batch, then add later ones.

    Later deliveries are added one calendar year of ``received_at`` at a
    time, the way yearly re-deliveries would arrive.
    """
    raw = Inputs(spark, folder).raw("market_quotes")
    batches = QuoteBatches(spark, new_run_dir(spark, "clean_quotes_batches"))
    cut = F.lit(cutoff).cast("timestamp_ntz")
    received = F.col("received_at").cast("timestamp_ntz")
    batches.add(raw.filter(received < cut), 0)
    later = raw.filter(received >= cut)
    # The distinct delivery years: a few small integers.
    years = sorted(r["y"] for r in later.select(F.year("received_at").alias("y")).distinct().collect())
    for y in years:
        batches.add(later.filter(F.year("received_at") == y), y)
    return batches.clean()


YEARS_PER_DELIVERY = 4


def _streamed_quotes(spark: SparkSession, folder: str) -> QuoteBatches:
    """Land the quotes a few years of arrival at a time, and let the stream take up each delivery before the next."""
    root = new_run_dir(spark, "quote_stream")
    batches = QuoteBatches(spark, f"{root}/quotes")
    raw = Inputs(spark, folder).raw("market_quotes")
    delivery = F.floor(F.year("received_at") / YEARS_PER_DELIVERY)
    # The distinct deliveries: a few small integers.
    for n in sorted(r[0] for r in raw.select(delivery).distinct().collect()):
        raw.filter(delivery == n).write.parquet(f"{root}/landing/{n}")
        run_quote_ingest(spark, f"{root}/landing/*", batches, f"{root}/checkpoint")
    return batches


def stream_quote_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean quotes kept current by a stream of deliveries."""
    return _streamed_quotes(spark, folder).clean()


def stream_monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price bars revised as deliveries stream in."""
    return _streamed_quotes(spark, folder).bars()


def stream_price_alerts(spark: SparkSession, folder: str, threshold_pct: float = 3.0) -> DataFrame:
    """Month-on-month price alerts over the streamed bars."""
    return alerts_from_bars(_streamed_quotes(spark, folder).bars(), threshold_pct)
