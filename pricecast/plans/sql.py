"""SQL statements (DuckDB dialect) of what the split, stand-in predictor and forecast jobs return."""

from pricecast.operators.sql import PANEL_CTE, PRICE_BARS_CTE, FX_BARS_CTE, _with
from pricecast.sources.sql import CLEAN_QUOTES_CTE, DAILY_RATES_CTE

_BASE = (CLEAN_QUOTES_CTE, DAILY_RATES_CTE, PRICE_BARS_CTE, FX_BARS_CTE, PANEL_CTE)

SPLIT_CTE = """
sp AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY period)
      <= floor(CAST(count(*) OVER (PARTITION BY series_id) AS DOUBLE) * (1.0 - 0.2)) THEN 'train'
    ELSE 'holdout' END AS split
  FROM panel
)"""

BASELINE_CTE = SPLIT_CTE + """,
wide AS (
  SELECT series_id, period, split, price,
    lag(price, 1) OVER w AS last_price,
    CASE WHEN count(price) OVER w3 >= 2 THEN avg(price) OVER w3 END AS mean_3,
    lag(price, 12) OVER w AS seasonal_12
  FROM sp
  WINDOW w AS (PARTITION BY series_id ORDER BY period),
    w3 AS (PARTITION BY series_id ORDER BY period ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
long AS (
  SELECT series_id, period, split, price, 'last_price' AS model, last_price AS prediction FROM wide
  UNION ALL SELECT series_id, period, split, price, 'mean_3', mean_3 FROM wide
  UNION ALL SELECT series_id, period, split, price, 'seasonal_12', seasonal_12 FROM wide
),
metrics AS (
  SELECT series_id, model,
    100 * avg(abs(price - prediction) / abs(price)) FILTER (WHERE prediction IS NOT NULL AND split = 'train' AND price <> 0) AS train_mape,
    100 * avg(abs(price - prediction) / abs(price)) FILTER (WHERE prediction IS NOT NULL AND split = 'holdout' AND price <> 0) AS mape,
    sqrt(avg((price - prediction) ^ 2) FILTER (WHERE prediction IS NOT NULL AND split = 'holdout')) AS rmse,
    CASE WHEN var_pop(price) FILTER (WHERE prediction IS NOT NULL AND split = 'holdout') > 0 THEN
      1 - sum((price - prediction) ^ 2) FILTER (WHERE prediction IS NOT NULL AND split = 'holdout')
        / (var_pop(price) FILTER (WHERE prediction IS NOT NULL AND split = 'holdout')
           * count(*) FILTER (WHERE prediction IS NOT NULL AND split = 'holdout')) END AS r2,
    avg(abs(price - prediction)) FILTER (WHERE prediction IS NOT NULL AND split = 'holdout') AS mae,
    stddev_pop(price - prediction) FILTER (WHERE prediction IS NOT NULL AND split = 'holdout') AS residual_std,
    avg(price - prediction) FILTER (WHERE prediction IS NOT NULL AND split = 'holdout') AS bias,
    count(*) FILTER (WHERE prediction IS NOT NULL AND split = 'holdout') AS n_holdout,
    count(*) FILTER (WHERE prediction IS NOT NULL AND split = 'holdout' AND price = 0) AS n_zero
  FROM long GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY coalesce(r2 > 0, false) DESC,
    mape ASC NULLS LAST, CASE model WHEN 'last_price' THEN 0 WHEN 'mean_3' THEN 1 ELSE 2 END) AS pick
  FROM metrics
)"""

# Train and holdout labels by time.
CHRONOLOGICAL_SPLIT_SQL = _with(*_BASE, SPLIT_CTE) + "SELECT series_id, period, split FROM sp"

# Accuracy of the three stand-in predictors.
BASELINE_METRICS_SQL = _with(*_BASE, BASELINE_CTE) + "SELECT * FROM metrics"

# Holdout residual spread, bias and count per predictor.
BASELINE_RESIDUALS_SQL = _with(*_BASE, BASELINE_CTE) + """
SELECT series_id, model, residual_std, bias, n_holdout AS n FROM metrics"""

# Absolute error per predictor and holdout month.
BASELINE_ABSOLUTE_ERRORS_SQL = _with(*_BASE, BASELINE_CTE) + """
SELECT series_id, model, period, price, prediction, abs(price - prediction) AS abs_error
FROM long WHERE split = 'holdout' AND prediction IS NOT NULL"""

# Champion predictor per series.
BASELINE_CHAMPION_SQL = _with(*_BASE, BASELINE_CTE) + """
SELECT series_id, model AS champion, mape, r2 FROM ranked WHERE pick = 1"""

# Grade per predictor.
BASELINE_GRADES_SQL = _with(*_BASE, BASELINE_CTE) + """
SELECT series_id, model, CASE WHEN pick = 1 THEN 'champion' WHEN r2 > 0.8 THEN 'excellent'
  WHEN r2 > 0.6 THEN 'good' ELSE 'fair' END AS grade FROM ranked"""

# Ranked leaderboard of the stand-in predictors.
BASELINE_LEADERBOARD_SQL = _with(*_BASE, BASELINE_CTE) + """
SELECT series_id, model,
  CAST(row_number() OVER (PARTITION BY series_id ORDER BY pick = 1 DESC, round(mape, 2) ASC NULLS LAST,
    CASE model WHEN 'last_price' THEN 0 WHEN 'mean_3' THEN 1 ELSE 2 END) AS INT) AS position,
  round(mape, 2) AS mape, round(rmse, 2) AS rmse, round(r2, 3) AS r2, round(mae, 2) AS mae,
  round(residual_std, 2) AS residual_std, false AS scaled, pick = 1 AS champion
FROM ranked"""

# Holdout actuals next to every predictor.
BASELINE_COMPARISON_SQL = _with(*_BASE, BASELINE_CTE) + """
SELECT series_id, period, price AS actual, last_price, mean_3, seasonal_12 FROM wide WHERE split = 'holdout'"""


def _recursion_columns(steps: int) -> str:
    names = ["a", "b", "c"]
    cols = []
    for s in range(1, steps + 1):
        cols.append(f"({names[-3]} + {names[-2]} + {names[-1]}) / 3 AS p{s}")
        names.append(f"p{s}")
    return ", ".join(cols)


STANDIN_FORECAST_CTE = BASELINE_CTE + """,
tail AS (
  SELECT series_id, period, lag(price, 2) OVER w AS a, lag(price, 1) OVER w AS b, price AS c,
    row_number() OVER (PARTITION BY series_id ORDER BY period DESC) AS rn,
    count(*) OVER (PARTITION BY series_id) AS n
  FROM panel WINDOW w AS (PARTITION BY series_id ORDER BY period)
),
rec AS (SELECT series_id, period, """ + _recursion_columns(12) + """ FROM tail WHERE rn = 1 AND n >= 3),
steps AS (
  SELECT series_id, period AS last_period, unnest([""" + ", ".join(f"{{'step': {s}, 'p': p{s}}}" for s in range(1, 13)) + """]) AS x
  FROM rec
),
fc AS (
  SELECT s.series_id, x.step AS step, last_day(last_period + to_months(x.step)) AS period, x.p AS prediction,
    x.p - 1.96 * m.residual_std * sqrt(x.step) AS lower, x.p + 1.96 * m.residual_std * sqrt(x.step) AS upper,
    100 / sqrt(x.step) AS confidence
  FROM steps s LEFT JOIN metrics m ON m.series_id = s.series_id AND m.model = 'last_price'
)"""

# Stand-in forecast with widening intervals.
STANDIN_INTERVALS_SQL = _with(*_BASE, STANDIN_FORECAST_CTE) + """
SELECT series_id, CAST(step AS INT) AS step, period, prediction, lower, upper, confidence FROM fc"""

# Gap between forecast steps and the latest actual.
STANDIN_CHANGE_SQL = _with(*_BASE, STANDIN_FORECAST_CTE) + """
, l AS (SELECT series_id, arg_max(price, period) AS latest_price FROM panel GROUP BY 1)
SELECT fc.series_id, CAST(step AS INT) AS step, prediction, latest_price,
  CASE WHEN latest_price <> 0 THEN 100 * (prediction - latest_price) / latest_price END AS change_pct
FROM fc JOIN l USING (series_id)"""

# Recent history stacked with forecast months.
STANDIN_TIMELINE_SQL = _with(*_BASE, STANDIN_FORECAST_CTE) + """
SELECT series_id, period, 'history' AS origin, price AS actual, NULL::DOUBLE AS prediction,
  NULL::DOUBLE AS lower, NULL::DOUBLE AS upper FROM panel
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY period DESC) <= 60
UNION ALL
SELECT series_id, period, 'forecast', NULL, prediction, lower, upper FROM fc"""

# Display records of the stand-in forecast.
STANDIN_RECORDS_SQL = _with(*_BASE, STANDIN_FORECAST_CTE) + """
SELECT series_id, CAST(step AS INT) AS step, strftime(period, '%Y-%m-%d') AS period, strftime(period, '%b-%y') AS label,
  round(prediction, 2) AS prediction, round(lower, 2) AS lower, round(upper, 2) AS upper,
  round(confidence, 1) AS confidence FROM fc"""

# Rolling-origin error of the stand-in recursion, horizons 1 to 3.
STANDIN_BACKTEST_SQL = _with(*_BASE) + """
, b AS (
  SELECT series_id, row_number() OVER w AS o, lag(price, 2) OVER w AS a, lag(price, 1) OVER w AS b,
    price AS c, lead(price, 1) OVER w AS y1, lead(price, 2) OVER w AS y2, lead(price, 3) OVER w AS y3
  FROM panel WINDOW w AS (PARTITION BY series_id ORDER BY period)
), r AS (SELECT *, """ + _recursion_columns(3) + """ FROM b WHERE o >= 24),
pairs AS (
  SELECT series_id, 1 AS h, y1 AS actual, p1 AS prediction FROM r WHERE y1 IS NOT NULL
  UNION ALL SELECT series_id, 2, y2, p2 FROM r WHERE y2 IS NOT NULL
  UNION ALL SELECT series_id, 3, y3, p3 FROM r WHERE y3 IS NOT NULL
)
SELECT series_id, h, avg(abs(actual - prediction)) AS mae,
  100 * avg(abs(actual - prediction) / abs(actual)) FILTER (WHERE actual <> 0) AS mape, count(*) AS n
FROM pairs GROUP BY 1, 2"""
