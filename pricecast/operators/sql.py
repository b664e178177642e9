"""SQL statements (DuckDB dialect) of what roll-ups, features, profiles and evaluation return.

Each constant is a complete statement over the raw tables registered as
views under their own names; tests run them in DuckDB and compare with the
DataFrame operators.
"""

from pricecast.sources.sql import CLEAN_QUOTES_CTE, DAILY_RATES_CTE, MONTHLY_CPI_CTE, READ_QUOTES_CTE


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


PRICE_BARS_CTE = """
bars AS (
  SELECT series_id, last_day(date) AS period,
    quantile_cont(price, 0.5) AS price, avg(price) AS price_mean,
    coalesce(stddev_samp(price), 0) AS price_volatility,
    min(price) AS price_min, max(price) AS price_max,
    quantile_cont(price, 0.25) AS price_q25, quantile_cont(price, 0.75) AS price_q75,
    max(price) - min(price) AS price_range,
    quantile_cont(price, 0.75) - quantile_cont(price, 0.25) AS price_iqr,
    count(*) AS n_quotes
  FROM clean GROUP BY 1, 2
)"""

FX_BARS_CTE = """
fx_span AS (SELECT date_trunc('month', min(date)) AS a, date_trunc('month', max(date)) AS b FROM rates),
fx_cal AS (SELECT last_day(CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE)) AS period FROM fx_span),
fx_month AS (
  SELECT last_day(date) AS period,
    arg_max(rate, date) FILTER (WHERE rate IS NOT NULL) AS fx,
    stddev_samp(rate) AS sd, max(rate) - min(rate) AS fx_range
  FROM rates GROUP BY 1
),
fx_bars AS (
  SELECT c.period, m.fx, coalesce(m.sd, 0) AS fx_volatility, m.fx_range
  FROM fx_cal c LEFT JOIN fx_month m USING (period)
)"""

PANEL_CTE = """
panel AS (
  SELECT b.series_id, b.period, b.price, b.price_volatility, b.price_range, b.price_iqr, b.n_quotes,
    f.fx, f.fx_volatility, f.fx_range
  FROM bars b LEFT JOIN fx_bars f USING (period)
)"""

DENSE_CTE = """
monthly AS (
  SELECT series_id, last_day(date) AS period, avg(price) AS mean_price, count(*) AS n_quotes
  FROM clean GROUP BY 1, 2
),
spans AS (
  SELECT series_id, date_trunc('month', min(period)) AS a, date_trunc('month', max(period)) AS b
  FROM monthly GROUP BY 1
),
cal AS (
  SELECT series_id, last_day(CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE)) AS period
  FROM spans
),
dense AS (
  SELECT c.series_id, c.period, m.mean_price, coalesce(m.n_quotes, 0) AS n_quotes
  FROM cal c LEFT JOIN monthly m USING (series_id, period)
)"""

_BASE = (CLEAN_QUOTES_CTE, DAILY_RATES_CTE, PRICE_BARS_CTE, FX_BARS_CTE, PANEL_CTE)

# Monthly price statistics per series across markets.
MONTHLY_PRICE_BARS_SQL = _with(CLEAN_QUOTES_CTE, PRICE_BARS_CTE) + "SELECT * FROM bars"

# Monthly FX level, volatility and range on a gap-free calendar.
MONTHLY_FX_BARS_SQL = _with(DAILY_RATES_CTE, FX_BARS_CTE) + "SELECT * FROM fx_bars"

# Monthly panel: price statistics with the month's FX attached.
MONTHLY_PANEL_SQL = _with(*_BASE) + "SELECT * FROM panel"

# Dense monthly mean price per series.
DENSE_MONTHLY_MEANS_SQL = _with(CLEAN_QUOTES_CTE, DENSE_CTE) + "SELECT * FROM dense"

# Calendar, cyclical, season and position columns of panel rows.
CALENDAR_FEATURES_SQL = _with(*_BASE) + """
SELECT series_id, period, year(period) AS year, month(period) AS month, quarter(period) AS quarter,
  sin(2 * pi() * month(period) / 12) AS month_sin, cos(2 * pi() * month(period) / 12) AS month_cos,
  sin(2 * pi() * quarter(period) / 4) AS quarter_sin, cos(2 * pi() * quarter(period) / 4) AS quarter_cos,
  CAST(row_number() OVER w - 1 AS INT) AS t,
  (row_number() OVER w - 1) / count(*) OVER (PARTITION BY series_id) AS t_norm,
  CAST(month(period) BETWEEN 3 AND 6 AS INT) AS harvest,
  CAST(month(period) BETWEEN 9 AND 12 AS INT) AS planting
FROM panel WINDOW w AS (PARTITION BY series_id ORDER BY period)"""

PANEL_N_CTE = """
pn AS (SELECT *, count(*) OVER (PARTITION BY series_id) AS n FROM panel)"""

# Price 1, 2, 3, 6 and 12 rows earlier (null for series of 12 rows or fewer).
PRICE_LAGS_SQL = _with(*_BASE, PANEL_N_CTE) + """
SELECT series_id, period,
  CASE WHEN n > 12 THEN lag(price, 1) OVER w END AS lag_1,
  CASE WHEN n > 12 THEN lag(price, 2) OVER w END AS lag_2,
  CASE WHEN n > 12 THEN lag(price, 3) OVER w END AS lag_3,
  CASE WHEN n > 12 THEN lag(price, 6) OVER w END AS lag_6,
  CASE WHEN n > 12 THEN lag(price, 12) OVER w END AS lag_12
FROM pn WINDOW w AS (PARTITION BY series_id ORDER BY period)"""


def _trailing(w: int, m: int) -> str:
    frame = f"(PARTITION BY series_id ORDER BY period ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"
    enough = f"count(price) OVER {frame} >= {m}"
    lo, hi = f"min(price) OVER {frame}", f"max(price) OVER {frame}"
    return f"""
  CASE WHEN n > 12 AND {enough} THEN avg(price) OVER {frame} END AS ma_{w},
  CASE WHEN n > 12 AND {enough} THEN stddev_samp(price) OVER {frame} END AS std_{w},
  CASE WHEN n > 12 THEN CASE WHEN {enough} AND {hi} <> {lo}
    THEN (price - {lo}) / ({hi} - {lo}) ELSE 0.5 END END AS position_{w}"""


TRAILING_CTE = """
tr AS (
  SELECT series_id, period, price, price_volatility, fx, n,""" + ",".join(
    _trailing(w, m) for w, m in ((3, 2), (6, 2), (12, 4))
) + """
  FROM pn
)"""

# Trailing mean, spread and range position over 3, 6 and 12 previous rows.
TRAILING_WINDOW_STATS_SQL = _with(*_BASE, PANEL_N_CTE, TRAILING_CTE) + """
SELECT series_id, period, ma_3, std_3, position_3, ma_6, std_6, position_6, ma_12, std_12, position_12
FROM tr"""


def _clip(x: str, lo: float, hi: float) -> str:
    return f"(CASE WHEN ({x}) IS NULL THEN NULL WHEN ({x}) < {lo} THEN {lo} WHEN ({x}) > {hi} THEN {hi} ELSE ({x}) END)"


def _ret(k: int) -> str:
    lagk = f"lag(price, {k}) OVER w"
    return f"""CASE WHEN n > 12 THEN CASE WHEN {lagk} IS NULL THEN 0.0
    WHEN {lagk} = 0 THEN sign(price) * 0.5
    ELSE {_clip(f'price / {lagk} - 1', -0.5, 0.5)} END END AS return_{k}"""


# Capped returns over 1, 3 and 12 rows and capped momentum.
CAPPED_RETURNS_SQL = _with(*_BASE, PANEL_N_CTE, TRAILING_CTE) + f"""
SELECT series_id, period, {_ret(1)}, {_ret(3)}, {_ret(12)},
  CASE WHEN n > 12 THEN CASE WHEN ma_3 IS NULL OR ma_3 = 0 THEN 0.0
    ELSE {_clip('price / ma_3 - 1', -0.5, 0.5)} END END AS momentum
FROM tr WINDOW w AS (PARTITION BY series_id ORDER BY period)"""

COVARIATE_CTE = """
cv1 AS (
  SELECT series_id, period, n, price, fx,
    last_value(fx IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY period
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fx_filled,
    last_value(CASE WHEN fx <> 0 THEN price / fx END IGNORE NULLS) OVER (PARTITION BY series_id
      ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fx_ratio,
    CASE WHEN n > 3 THEN avg(fx) OVER (PARTITION BY series_id ORDER BY period
      ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS fx_ma
  FROM pn
),
cv AS (
  SELECT *, lag(fx_filled, 1) OVER (PARTITION BY series_id ORDER BY period) AS prev_fx,
    CASE WHEN n > 3 THEN avg(fx_ratio) OVER (PARTITION BY series_id ORDER BY period
      ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS fx_ratio_ma
  FROM cv1
)"""

# Exchange-rate return, trailing rate mean, price-to-rate ratio and its mean.
COVARIATE_FEATURES_SQL = _with(*_BASE, PANEL_N_CTE, COVARIATE_CTE) + f"""
SELECT series_id, period,
  CASE WHEN prev_fx IS NULL OR prev_fx = 0 OR fx_filled IS NULL THEN 0.0
    ELSE {_clip('fx_filled / prev_fx - 1', -0.3, 0.3)} END AS fx_return,
  fx_ma, fx_ratio, fx_ratio_ma
FROM cv"""

# Volatility regime, trend strength and bull flag.
REGIME_FEATURES_SQL = _with(*_BASE, PANEL_N_CTE, TRAILING_CTE) + f"""
, rg AS (
  SELECT *, avg(price_volatility) OVER (PARTITION BY series_id ORDER BY period
    ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS vol_ma FROM tr
)
SELECT series_id, period, vol_ma,
  CASE WHEN vol_ma IS NULL OR vol_ma = 0 OR price_volatility IS NULL THEN 1.0
    ELSE {_clip('price_volatility / vol_ma', 0.0, 5.0)} END AS vol_ratio,
  CASE WHEN n > 12 THEN CASE WHEN ma_3 IS NULL OR ma_3 = 0 OR ma_12 IS NULL OR ma_12 = 0 THEN 0.0
    ELSE {_clip('ma_3 / ma_12 - 1', -0.3, 0.3)} END END AS trend,
  CASE WHEN n > 12 THEN CASE WHEN price > ma_12 THEN 1 ELSE 0 END END AS bull
FROM rg"""

_MEASURES = ("price_volatility", "price_range", "price_iqr", "n_quotes", "fx", "fx_volatility", "fx_range")

WINSOR_CTE = """
pd AS (
  SELECT series_id, period, price, price_volatility, price_range, price_iqr,
    CAST(n_quotes AS DOUBLE) AS n_quotes, fx, fx_volatility, fx_range FROM panel
),
q AS (
  SELECT series_id, """ + ", ".join(
    f"quantile_cont({c}, 0.001) AS lo_{c}, quantile_cont({c}, 0.999) AS hi_{c}" for c in _MEASURES
) + """
  FROM pd GROUP BY 1
),
wz AS (
  SELECT pd.series_id, pd.period, pd.price, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} < lo_{c} THEN lo_{c} WHEN {c} > hi_{c} THEN hi_{c} ELSE {c} END AS {c}"
    for c in _MEASURES
) + """
  FROM pd JOIN q USING (series_id)
)"""

# Panel measures clamped to per-series 0.1% and 99.9% quantiles.
WINSORIZED_PANEL_SQL = _with(*_BASE, WINSOR_CTE) + "SELECT * FROM wz"

# Winsorized panel with gaps filled by per-series medians.
MEDIAN_FILLED_PANEL_SQL = _with(*_BASE, WINSOR_CTE) + """
, med AS (SELECT series_id, """ + ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in _MEASURES) + """
  FROM wz GROUP BY 1)
SELECT series_id, period, price, """ + ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in _MEASURES) + """
FROM wz JOIN med USING (series_id)"""


def _ffbf(c: str) -> str:
    return (
        f"coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY period "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value({c} IGNORE NULLS) OVER "
        f"(PARTITION BY series_id ORDER BY period ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}"
    )


# FX columns filled forward, then backward.
FILLED_FX_SQL = _with(*_BASE) + f"""
SELECT series_id, period, {_ffbf('fx')}, {_ffbf('fx_volatility')}, {_ffbf('fx_range')} FROM panel"""

# Last sixty calendar months of each series.
LAST_SIXTY_MONTHS_SQL = _with(*_BASE) + """
SELECT series_id, period, price, n_quotes FROM (
  SELECT *, max(period) OVER (PARTITION BY series_id) AS l FROM panel
) WHERE period > last_day(l - INTERVAL 60 MONTH)"""

# Last sixty panel rows of each series.
LAST_SIXTY_ROWS_SQL = _with(*_BASE) + """
SELECT series_id, period, price, fx FROM panel
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY period DESC) <= 60"""

# Latest monthly move per series against a 3% threshold.
LATEST_MOVE_ALERTS_SQL = _with(*_BASE) + """
, x AS (
  SELECT series_id, period, price, lag(price) OVER (PARTITION BY series_id ORDER BY period) AS previous_price,
    row_number() OVER (PARTITION BY series_id ORDER BY period DESC) AS rn FROM panel
)
SELECT series_id, period, price, previous_price,
  CASE WHEN previous_price <> 0 THEN 100 * (price - previous_price) / previous_price END AS change_pct,
  CASE WHEN previous_price <> 0 AND 100 * (price - previous_price) / previous_price > 3 THEN 'warning'
       WHEN previous_price <> 0 AND 100 * (price - previous_price) / previous_price < -3 THEN 'alert' END AS level
FROM x WHERE rn = 1 AND previous_price IS NOT NULL"""

# Spread of uncapped month-to-month returns and the latest price.
RETURN_VOLATILITY_SQL = _with(*_BASE) + """
, r AS (
  SELECT series_id, period, price,
    price / NULLIF(lag(price) OVER (PARTITION BY series_id ORDER BY period), 0) - 1 AS ret FROM panel
)
SELECT series_id, 100 * stddev_samp(ret) AS volatility_pct, arg_max(price, period) AS latest_price
FROM r GROUP BY 1"""

# Size, span, null cells and price summary per series.
PANEL_DIAGNOSTICS_SQL = _with(*_BASE) + """
SELECT series_id, count(*) AS n_rows, min(period) AS first_period, max(period) AS last_period,
  sum(""" + " + ".join(
    f"CAST({c} IS NULL AS BIGINT)"
    for c in ("series_id", "period", "price", *_MEASURES)
) + """) AS n_missing,
  avg(price) AS mean_price, stddev_samp(price) AS std_price
FROM panel GROUP BY 1"""

# Prices deflated by the index and in dollars.
REAL_PRICES_SQL = _with(*_BASE, MONTHLY_CPI_CTE) + """
SELECT p.series_id, p.period, p.price, c.cpi, p.price * 100 / c.cpi AS real_price,
  CASE WHEN p.fx <> 0 THEN p.price / p.fx END AS usd_price
FROM panel p LEFT JOIN cpi c USING (period)"""

# Each market's monthly median against the all-market median.
MARKET_BASIS_SQL = _with(*_BASE) + """
, m AS (
  SELECT series_id, market, last_day(date) AS period, quantile_cont(price, 0.5) AS market_price,
    count(*) AS n_quotes FROM clean WHERE market IS NOT NULL GROUP BY 1, 2, 3
)
SELECT m.series_id, m.market, m.period, m.market_price, m.market_price - p.price AS basis,
  CASE WHEN p.price <> 0 THEN 100 * (m.market_price - p.price) / p.price END AS basis_pct, m.n_quotes
FROM m JOIN panel p USING (series_id, period)"""

# Mean of the first and last twelve dense months.
FIRST_LAST_YEAR_SQL = _with(CLEAN_QUOTES_CTE, DENSE_CTE) + """
, r AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY period) AS a,
    row_number() OVER (PARTITION BY series_id ORDER BY period DESC) AS d FROM dense
), s AS (
  SELECT series_id, avg(mean_price) FILTER (WHERE a <= 12) AS first_mean,
    avg(mean_price) FILTER (WHERE d <= 12) AS last_mean FROM r GROUP BY 1
)
SELECT *, CASE WHEN first_mean <> 0 THEN 100 * (last_mean - first_mean) / first_mean END AS change_pct FROM s"""

# Mean raw quote price per calendar month.
SEASONAL_PROFILE_SQL = _with(CLEAN_QUOTES_CTE) + """
SELECT series_id, month(date) AS month, avg(price) AS mean_price, count(*) AS n_quotes
FROM clean GROUP BY 1, 2"""

# Dearest and cheapest calendar month.
SEASONAL_EXTREMES_SQL = _with(CLEAN_QUOTES_CTE) + """
, p AS (SELECT series_id, month(date) AS month, avg(price) AS mean_price FROM clean GROUP BY 1, 2),
hi AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY mean_price DESC, month) = 1),
lo AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY mean_price, month) = 1)
SELECT hi.series_id, hi.month AS dearest_month, hi.mean_price AS dearest_price,
  lo.month AS cheapest_month, lo.mean_price AS cheapest_price
FROM hi JOIN lo USING (series_id)"""

# OLS slope of non-empty monthly means against their position.
MONTHLY_TREND_SQL = _with(CLEAN_QUOTES_CTE, DENSE_CTE) + """
, x AS (
  SELECT series_id, mean_price, row_number() OVER (PARTITION BY series_id ORDER BY period) - 1 AS t
  FROM dense WHERE mean_price IS NOT NULL
)
SELECT series_id, CASE WHEN count(*) >= 2 THEN regr_slope(mean_price, t) END AS slope, count(*) AS n_months
FROM x GROUP BY 1"""

FX_MONTHLY_MEAN_CTE = """
fxm AS (SELECT last_day(date) AS period, avg(rate) AS rate FROM rates GROUP BY 1)"""

# Correlation of monthly means with monthly FX and with CPI.
PRICE_CORRELATIONS_SQL = _with(CLEAN_QUOTES_CTE, DENSE_CTE, DAILY_RATES_CTE, FX_MONTHLY_MEAN_CTE, MONTHLY_CPI_CTE) + """
, a AS (
  SELECT d.series_id,
    CASE WHEN stddev_samp(d.mean_price) * stddev_samp(f.rate) <> 0
      THEN covar_samp(d.mean_price, f.rate) / (stddev_samp(d.mean_price) * stddev_samp(f.rate)) END AS fx_corr,
    count(*) AS n_fx_months
  FROM dense d JOIN fxm f USING (period) WHERE d.mean_price IS NOT NULL AND f.rate IS NOT NULL GROUP BY 1
), b AS (
  SELECT d.series_id,
    CASE WHEN stddev_samp(d.mean_price) * stddev_samp(c.cpi) <> 0
      THEN covar_samp(d.mean_price, c.cpi) / (stddev_samp(d.mean_price) * stddev_samp(c.cpi)) END AS cpi_corr,
    count(*) AS n_cpi_months
  FROM dense d JOIN cpi c USING (period) WHERE d.mean_price IS NOT NULL AND c.cpi IS NOT NULL GROUP BY 1
), s AS (SELECT DISTINCT series_id FROM dense)
SELECT s.series_id, a.fx_corr, coalesce(a.n_fx_months, 0) AS n_fx_months,
  b.cpi_corr, coalesce(b.n_cpi_months, 0) AS n_cpi_months
FROM s LEFT JOIN a USING (series_id) LEFT JOIN b USING (series_id)"""

# OLS line of monthly mean price on monthly FX.
PRICE_ON_FX_SQL = _with(CLEAN_QUOTES_CTE, DENSE_CTE, DAILY_RATES_CTE, FX_MONTHLY_MEAN_CTE) + """
, a AS (
  SELECT d.series_id, regr_slope(d.mean_price, f.rate) AS s, regr_intercept(d.mean_price, f.rate) AS i,
    var_pop(f.rate) AS v, count(*) AS n
  FROM dense d JOIN fxm f USING (period) WHERE d.mean_price IS NOT NULL AND f.rate IS NOT NULL GROUP BY 1
), s AS (SELECT DISTINCT series_id FROM dense)
SELECT s.series_id, CASE WHEN n >= 2 AND v > 0 THEN a.s END AS slope,
  CASE WHEN n >= 2 AND v > 0 THEN a.i END AS intercept, coalesce(n, 0) AS n_pairs
FROM s LEFT JOIN a USING (series_id)"""

# Within-month spread on the dense calendar and its three-month mean.
SMOOTHED_SPREAD_SQL = _with(CLEAN_QUOTES_CTE) + """
, m AS (SELECT series_id, last_day(date) AS period, stddev_samp(price) AS month_std FROM clean GROUP BY 1, 2),
sp AS (SELECT series_id, date_trunc('month', min(period)) AS a, date_trunc('month', max(period)) AS b FROM m GROUP BY 1),
cal AS (SELECT series_id, last_day(CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE)) AS period FROM sp),
d AS (SELECT c.series_id, c.period, m.month_std FROM cal c LEFT JOIN m USING (series_id, period))
SELECT series_id, period, month_std,
  CASE WHEN count(month_std) OVER w = 3 THEN avg(month_std) OVER w END AS smoothed
FROM d WINDOW w AS (PARTITION BY series_id ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

# Markets quoting each series, with counts.
SERIES_MARKETS_SQL = _with(CLEAN_QUOTES_CTE) + """
SELECT series_id, market, count(*) AS n_quotes FROM clean GROUP BY 1, 2"""

# Count, mean and spread per series and market.
MARKET_STATS_SQL = _with(CLEAN_QUOTES_CTE) + """
SELECT series_id, market, count(*) AS n_quotes, avg(price) AS mean_price, stddev_samp(price) AS std_price
FROM clean WHERE market IS NOT NULL GROUP BY 1, 2"""

# Thirty equal-width price bins per series, empty bins kept.
PRICE_HISTOGRAM_SQL = _with(CLEAN_QUOTES_CTE) + """
, s AS (
  SELECT series_id, CASE WHEN min(price) = max(price) THEN min(price) - 0.5 ELSE min(price) END AS lo,
    CASE WHEN min(price) = max(price) THEN max(price) + 0.5 ELSE max(price) END AS hi FROM clean GROUP BY 1
), s2 AS (SELECT *, (hi - lo) / 30 AS w FROM s),
r AS (SELECT series_id, price, lo, w, floor((price - lo) / w) AS b FROM clean JOIN s2 USING (series_id)),
c AS (
  SELECT series_id, CAST(least(CASE WHEN price < lo + b * w THEN b - 1
    WHEN price >= lo + (b + 1) * w THEN b + 1 ELSE b END, 29) AS INT) AS bin, count(*) AS n
  FROM r GROUP BY 1, 2
), g AS (SELECT series_id, lo, w, unnest(range(0, 30)) AS bin FROM s2)
SELECT g.series_id, CAST(g.bin AS INT) AS bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper,
  coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g.series_id = c.series_id AND CAST(g.bin AS INT) = c.bin"""

# Box-plot statistics per series and market below 500.
BOX_STATS_SQL = _with(CLEAN_QUOTES_CTE) + """
, k AS (SELECT series_id, market, price FROM clean WHERE market IS NOT NULL AND price <= 500),
q AS (
  SELECT series_id, market, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
    quantile_cont(price, 0.75) AS q3 FROM k GROUP BY 1, 2
)
SELECT series_id, market, count(*) AS n, q1, median, q3,
  min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM k JOIN q USING (series_id, market) GROUP BY series_id, market, q1, median, q3"""

# Latest quote, range and count per series, with the latest FX.
LATEST_SNAPSHOT_SQL = _with(CLEAN_QUOTES_CTE, DAILY_RATES_CTE) + """
, l AS (
  SELECT series_id, date AS last_date, price AS last_price FROM clean
  QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY date DESC, market DESC NULLS LAST, price DESC) = 1
), a AS (SELECT series_id, min(price) AS min_price, max(price) AS max_price, count(*) AS n_quotes FROM clean GROUP BY 1),
f AS (SELECT arg_max(rate, date) FILTER (WHERE rate IS NOT NULL) AS last_fx FROM rates)
SELECT l.series_id, last_date, last_price, min_price, max_price, n_quotes, f.last_fx
FROM l JOIN a USING (series_id) CROSS JOIN f"""

# Per delivered file: counted rows, faults and rows kept.
QUOTE_QUALITY_SQL = "WITH " + CLEAN_QUOTES_CTE.split(",\nclean AS")[0] + """
SELECT source_file, count(*) AS n_rows, count(*) FILTER (WHERE date IS NULL) AS n_bad_date,
  count(*) FILTER (WHERE price IS NULL) AS n_bad_price, count(*) FILTER (WHERE market IS NULL) AS n_null_market,
  count(*) FILTER (WHERE series_id IS NULL OR series_id = '') AS n_empty_product,
  count(*) FILTER (WHERE ok) AS n_kept
FROM judged_ok GROUP BY 1"""

# Same quote posted under several ids.
DUPLICATE_QUOTES_SQL = _with(CLEAN_QUOTES_CTE) + """
SELECT series_id, market, date, price, count(DISTINCT quote_id) AS n_ids, min(quote_id) AS first_quote_id
FROM clean GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT quote_id) >= 2"""

# Quotes received after their month closed.
LATE_ARRIVALS_SQL = _with(CLEAN_QUOTES_CTE) + """
SELECT series_id, last_day(date) AS period, count(*) AS n_quotes,
  count(*) FILTER (WHERE received_at >= CAST(last_day(date) + INTERVAL 1 DAY AS TIMESTAMP)) AS n_late,
  CAST(max(CAST(received_at AS DATE) - date) AS INT) AS max_delay_days
FROM clean GROUP BY 1, 2"""

# Summary of every double column of the side tables.
SIDE_TABLE_SUMMARY_SQL = """
WITH crop AS (SELECT sup_sembrada_ha, sup_cosechada_ha, produccion_t, rendimiento_kg_ha FROM crop_stats),
clim AS (SELECT ene, feb, mar, abr, may, jun, jul, ago, sep, oct, nov, dic FROM climate_normals),
l AS (
  SELECT 'crop_stats' AS table_name, column_name, value FROM (
    FROM crop UNPIVOT INCLUDE NULLS (value FOR column_name IN
      (sup_sembrada_ha, sup_cosechada_ha, produccion_t, rendimiento_kg_ha)))
  UNION ALL
  SELECT 'climate_normals', column_name, value FROM (
    FROM clim UNPIVOT INCLUDE NULLS (value FOR column_name IN
      (ene, feb, mar, abr, may, jun, jul, ago, sep, oct, nov, dic)))
)
SELECT table_name, column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
  min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
  quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l GROUP BY 1, 2"""

# Three most frequent values of each side-table text column.
SIDE_TABLE_TOP_VALUES_SQL = """
WITH crop AS (SELECT campania, provincia, departamento, cultivo FROM crop_stats),
clim AS (SELECT estacion, variable FROM climate_normals),
l AS (
  SELECT 'crop_stats' AS table_name, column_name, value FROM (
    FROM crop UNPIVOT INCLUDE NULLS (value FOR column_name IN (campania, provincia, departamento, cultivo)))
  UNION ALL
  SELECT 'climate_normals', column_name, value FROM (
    FROM clim UNPIVOT INCLUDE NULLS (value FOR column_name IN (estacion, variable)))
), c AS (SELECT table_name, column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT table_name, column_name, CAST(row_number() OVER (PARTITION BY table_name, column_name
  ORDER BY n DESC, value COLLATE "C") AS INT) AS rank, value, n
FROM c QUALIFY rank <= 3"""

# Every month with an earlier month in its series' bars, against a 3% threshold.
MONTHLY_MOVE_ALERTS_SQL = _with(CLEAN_QUOTES_CTE, PRICE_BARS_CTE) + """
, x AS (
  SELECT series_id, period, price, lag(price) OVER (PARTITION BY series_id ORDER BY period) AS previous_price
  FROM bars
)
SELECT series_id, period, price, previous_price,
  CASE WHEN previous_price <> 0 THEN 100 * (price - previous_price) / previous_price END AS change_pct,
  CASE WHEN previous_price <> 0 AND 100 * (price - previous_price) / previous_price > 3 THEN 'warning'
       WHEN previous_price <> 0 AND 100 * (price - previous_price) / previous_price < -3 THEN 'alert' END AS level
FROM x WHERE previous_price IS NOT NULL"""

# One insight row per series, joining trend, spread, seasonal extremes and correlations.
SERIES_INSIGHTS_SQL = _with(CLEAN_QUOTES_CTE) + f"""
, s AS (SELECT series_id, stddev_samp(price) AS price_std FROM clean GROUP BY 1)
SELECT s.series_id, t.slope AS trend_slope, s.price_std, e.dearest_month, e.cheapest_month, c.fx_corr, c.cpi_corr
FROM s
LEFT JOIN ({MONTHLY_TREND_SQL}) t USING (series_id)
LEFT JOIN ({SEASONAL_EXTREMES_SQL}) e USING (series_id)
LEFT JOIN ({PRICE_CORRELATIONS_SQL}) c USING (series_id)"""

# Column names of the raw input tables, in schema order.
RAW_TABLE_COLUMNS = {
    "market_quotes": ("quote_id", "fecha", "mercado", "producto", "precio", "source_file", "received_at"),
    "feed_lines": ("line_id", "file_name", "line_no", "raw"),
    "fx_rates": ("indice_tiempo", "dolar_estadounidense", "dolar_oficial_venta", "published_at"),
    "cpi_index": ("indice_tiempo", "ipc_ng_nacional", "ipc_ng_nacional_tasa_variacion_mensual"),
    "crop_stats": (
        "id_registro", "campania", "provincia", "departamento", "cultivo", "sup_sembrada_ha",
        "sup_cosechada_ha", "produccion_t", "rendimiento_kg_ha",
    ),
    "climate_normals": (
        "estacion", "variable", "ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "sep", "oct",
        "nov", "dic",
    ),
    "scenarios": ("scenario", "multiply", "assign", "weight", "description"),
    "forecast_requests": ("request_id", "producto", "mercado", "horizonte", "requested_at"),
}


def _overview_part(table: str, cols: tuple[str, ...]) -> str:
    names = ", ".join(f"'{c}'" for c in cols)
    blank = " AND ".join(f"{c} IS NULL" for c in cols)
    return (
        f"SELECT '{table}' AS table_name, count(*) AS n_rows, CAST({len(cols)} AS INT) AS n_columns, "
        f"[{names}] AS column_names, count(*) FILTER (WHERE {blank}) AS n_blank_rows FROM {table}"
    )


# Size, columns and fully blank rows of every raw input table.
TABLE_OVERVIEW_SQL = "\nUNION ALL\n".join(_overview_part(t, c) for t, c in RAW_TABLE_COLUMNS.items())

# Each monthly price at the close of its month, and now.
PRICE_REVISIONS_SQL = "WITH latest AS (SELECT DISTINCT ON (quote_id, received_at) * FROM market_quotes)," + READ_QUOTES_CTE + """,
stood AS (
  SELECT *, last_day(date) AS period, last_day(date) + INTERVAL 1 DAY AS closed,
    lead(received_at) OVER (PARTITION BY quote_id ORDER BY received_at) AS until
  FROM judged_ok
),
closing AS (
  SELECT series_id, period, quantile_cont(price, 0.5) AS closing_price, count(*) AS n_closing
  FROM stood WHERE ok AND received_at < closed AND (until IS NULL OR until >= closed) GROUP BY 1, 2
),
final AS (
  SELECT series_id, period, quantile_cont(price, 0.5) AS final_price, count(*) AS n_final
  FROM stood WHERE ok AND until IS NULL GROUP BY 1, 2
)
SELECT series_id, period, closing_price, coalesce(n_closing, 0) AS n_closing, final_price, coalesce(n_final, 0) AS n_final,
  100 * (final_price - closing_price) / nullif(closing_price, 0) AS revision_pct
FROM closing FULL JOIN final USING (series_id, period)"""

# Quotes outside 1.5 interquartile ranges of their series and month.
PRICE_OUTLIERS_SQL = _with(CLEAN_QUOTES_CTE, """
fences AS (
  SELECT series_id, last_day(date) AS period, quantile_cont(price, 0.5) AS med,
    quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
  FROM clean GROUP BY 1, 2
)""") + """
SELECT quote_id, series_id, market, date, price, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  price / nullif(med, 0) AS times_median
FROM clean JOIN fences USING (series_id) WHERE period = last_day(date)
  AND (price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1))"""

# Past changes of each series over one to twelve calendar months.
PRICE_RISK_SQL = _with(CLEAN_QUOTES_CTE, DAILY_RATES_CTE, PRICE_BARS_CTE, FX_BARS_CTE, PANEL_CTE, """
prices AS (
  SELECT series_id, period, 'ars' AS currency, price FROM panel
  UNION ALL SELECT series_id, period, 'usd', price / nullif(fx, 0) FROM panel
),
pairs AS (
  SELECT series_id, currency, CAST(m AS INT) AS months, a.period AS start, 100 * (b.price - a.price) / a.price AS pct
  FROM prices a JOIN prices b USING (series_id, currency), range(1, 13) t(m)
  WHERE b.period = last_day(a.period + to_months(CAST(m AS INT))) AND a.price <> 0 AND b.price IS NOT NULL
)""") + """
SELECT series_id, currency, months, count(*) AS n, quantile_cont(pct, 0.5) AS median_pct, quantile_cont(pct, 0.95) AS p95_pct,
  max(pct) AS worst_pct, first(start ORDER BY pct DESC, start) AS worst_from, 100.0 * count(*) FILTER (WHERE pct > 0) / count(*) AS share_up_pct
FROM pairs GROUP BY 1, 2, 3"""

HARVEST_AND_PRICES_SQL = _with(CLEAN_QUOTES_CTE, DAILY_RATES_CTE, FX_BARS_CTE, r"""
named AS (
  SELECT strip_accents(lower(trim(cultivo))) AS crop, CAST(left(trim(campania), 4) AS INT) AS year, produccion_t AS t, sup_cosechada_ha AS ha
  FROM crop_stats WHERE trim(cultivo) <> '' AND regexp_full_match(trim(campania), '\d{4}/(\d{2}|\d{4})')
    AND right(CAST(CAST(left(trim(campania), 4) AS INT) + 1 AS VARCHAR), length(trim(campania)) - 5) = substr(trim(campania), 6)
),
harvests AS (
  SELECT crop, year, sum(t) AS production_t, 1000 * sum(t) FILTER (WHERE ha IS NOT NULL) / nullif(sum(ha) FILTER (WHERE t IS NOT NULL), 0) AS yield_kg_ha
  FROM named GROUP BY 1, 2
),
sold AS (
  SELECT crop, year(date - INTERVAL 2 MONTH) - 1 AS year, median(price / fx) AS usd_price, count(*) AS n_quotes
  FROM clean JOIN fx_bars ON period = last_day(date) AND fx <> 0
  JOIN (SELECT DISTINCT crop FROM named) ON starts_with(strip_accents(lower(series_id)) || ' ', crop)
    AND NOT regexp_matches(substr(strip_accents(lower(series_id)), length(crop) + 1), '^[\p{L}\p{N}]')
  GROUP BY 1, 2
),
seasons AS (SELECT * FROM harvests LEFT JOIN sold USING (crop, year))""") + """
SELECT a.crop, a.year || '/' || right(CAST(a.year + 1 AS VARCHAR), 2) AS season, a.production_t, a.yield_kg_ha, a.usd_price,
  coalesce(a.n_quotes, 0) AS n_quotes, 100 * (a.production_t - b.production_t) / nullif(b.production_t, 0) AS production_change_pct,
  100 * (a.usd_price - b.usd_price) / nullif(b.usd_price, 0) AS price_change_pct
FROM seasons a LEFT JOIN seasons b ON b.crop = a.crop AND b.year = a.year - 1"""
