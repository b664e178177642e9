"""SQL statements (DuckDB dialect) of what the ingestion jobs return.

Each constant states, over the raw tables registered as views under their
own names, what a job returns. Tests run them in DuckDB and compare. The
``*_CTE`` pieces are shared named steps that other statements build on.
"""

LATEST_DELIVERY_CTE = """
latest AS (
  SELECT * FROM market_quotes
  QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY received_at DESC) = 1
)"""

# Product, date and price of the rows of ``latest``.
READ_QUOTES_CTE = r"""
parts AS (
  SELECT *,
    regexp_replace(fecha, '^\s+|\s+$', '', 'g') AS f,
    translate(regexp_extract(precio, '[0-9.,]+', 0), ',', '.') AS run
  FROM latest
),
dated AS (
  SELECT *,
    regexp_matches(f, '^[0-9]{1,2}-[0-9]{1,2}-([0-9]{2}|[0-9]{4})$') AS date_ok,
    regexp_extract(f, '-([0-9]+)$', 1) AS yt
  FROM parts
),
judged AS (
  SELECT quote_id,
    lower(regexp_replace(regexp_replace(producto, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')) AS series_id,
    mercado AS market,
    CASE WHEN date_ok THEN TRY_CAST(printf('%04d-%02d-%02d',
        CASE WHEN length(yt) = 4 THEN CAST(yt AS INT)
             WHEN CAST(yt AS INT) <= 68 THEN 2000 + CAST(yt AS INT)
             ELSE 1900 + CAST(yt AS INT) END,
        CAST(regexp_extract(f, '^[0-9]+-([0-9]+)-', 1) AS INT),
        CAST(regexp_extract(f, '^([0-9]+)-', 1) AS INT)) AS DATE) END AS date,
    CASE WHEN regexp_matches(run, '^([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(run AS DOUBLE) END AS price,
    received_at, producto, source_file
  FROM dated
),
judged_ok AS (
  SELECT *, (series_id IS NOT NULL AND series_id <> '' AND date IS NOT NULL AND price IS NOT NULL) AS ok
  FROM judged
)"""

# Latest delivery per quote id, with product, date and price read.
JUDGED_QUOTES_CTE = LATEST_DELIVERY_CTE + "," + READ_QUOTES_CTE

CLEAN_QUOTES_CTE = JUDGED_QUOTES_CTE + r""",
clean AS (
  SELECT quote_id, series_id, market, date, price, received_at FROM judged_ok WHERE ok
)"""

# Clean quotes of the whole delivered table.
CLEAN_QUOTES_SQL = "WITH " + CLEAN_QUOTES_CTE + "\nSELECT * FROM clean"

# Clean quotes whose raw product matches 'maiz', case ignored.
MAIZE_QUOTES_SQL = "WITH " + CLEAN_QUOTES_CTE + r"""
SELECT c.* FROM clean c JOIN judged_ok j USING (quote_id)
WHERE regexp_matches(j.producto, 'maiz', 'i')"""

# Every distinct date text and its day-month-year reading.
DATE_READINGS_SQL = r"""
WITH t AS (
  SELECT DISTINCT fecha, regexp_replace(fecha, '^\s+|\s+$', '', 'g') AS f
  FROM market_quotes WHERE fecha IS NOT NULL
), p AS (
  SELECT *, regexp_matches(f, '^[0-9]{1,2}-[0-9]{1,2}-([0-9]{2}|[0-9]{4})$') AS ok,
    regexp_extract(f, '-([0-9]+)$', 1) AS yt FROM t
)
SELECT fecha, CASE WHEN ok THEN TRY_CAST(printf('%04d-%02d-%02d',
    CASE WHEN length(yt) = 4 THEN CAST(yt AS INT)
         WHEN CAST(yt AS INT) <= 68 THEN 2000 + CAST(yt AS INT)
         ELSE 1900 + CAST(yt AS INT) END,
    CAST(regexp_extract(f, '^[0-9]+-([0-9]+)-', 1) AS INT),
    CAST(regexp_extract(f, '^([0-9]+)-', 1) AS INT)) AS DATE) END AS date
FROM p"""

# Every distinct price text and its reading.
PRICE_READINGS_SQL = r"""
WITH t AS (
  SELECT DISTINCT precio, translate(regexp_extract(precio, '[0-9.,]+', 0), ',', '.') AS run
  FROM market_quotes WHERE precio IS NOT NULL
)
SELECT precio, CASE WHEN regexp_matches(run, '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
  THEN TRY_CAST(run AS DOUBLE) END AS price
FROM t"""

# Climate normals without fully blank rows.
CLIMATE_WITHOUT_BLANK_ROWS_SQL = """
SELECT * FROM climate_normals
WHERE NOT (estacion IS NULL AND variable IS NULL AND ene IS NULL AND feb IS NULL AND mar IS NULL
  AND abr IS NULL AND may IS NULL AND jun IS NULL AND jul IS NULL AND ago IS NULL AND sep IS NULL
  AND oct IS NULL AND nov IS NULL AND dic IS NULL)"""

DAILY_RATES_CTE = r"""
rates AS (
  SELECT TRY_CAST(TRY_STRPTIME(indice_tiempo, '%Y-%m-%d') AS DATE) AS date,
    coalesce(dolar_estadounidense, dolar_oficial_venta) AS rate,
    (dolar_estadounidense IS NULL AND dolar_oficial_venta IS NOT NULL) AS used_fallback
  FROM fx_rates
  WHERE TRY_STRPTIME(indice_tiempo, '%Y-%m-%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(TRY_STRPTIME(indice_tiempo, '%Y-%m-%d') AS DATE)
                             ORDER BY published_at DESC) = 1
)"""

# One exchange rate per day, the latest publication winning.
DAILY_RATES_SQL = "WITH " + DAILY_RATES_CTE + "\nSELECT * FROM rates"

MONTHLY_CPI_CTE = r"""
cpi AS (
  SELECT last_day(CAST(TRY_STRPTIME(indice_tiempo, '%Y-%m-%d') AS DATE)) AS period,
    ipc_ng_nacional AS cpi,
    ipc_ng_nacional_tasa_variacion_mensual AS cpi_change_pct
  FROM cpi_index WHERE TRY_STRPTIME(indice_tiempo, '%Y-%m-%d') IS NOT NULL
)"""

# Monthly consumer price index labelled by month end.
MONTHLY_CPI_SQL = "WITH " + MONTHLY_CPI_CTE + "\nSELECT * FROM cpi"
