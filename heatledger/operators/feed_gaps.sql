-- Runs of hours without a value in the price and consumption series (DuckDB).
-- uses: raw_prices raw_consumption
SELECT feed, timezone('UTC', h + INTERVAL 1 HOUR) AS gap_start, timezone('UTC', next) AS gap_end, date_diff('hour', h, next) - 1 AS missing_hours
FROM (SELECT feed, h, lead(h) OVER (PARTITION BY feed ORDER BY h) AS next FROM (
  SELECT DISTINCT 'price' AS feed, date_trunc('hour', ts) AS h FROM raw_prices WHERE price_eur_mwh IS NOT NULL
  UNION ALL SELECT DISTINCT 'grid', date_trunc('hour', ts) FROM raw_consumption WHERE consumption_mwh IS NOT NULL))
WHERE date_diff('hour', h, next) > 1
