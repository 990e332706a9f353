-- Cost of heat loss at the price of its hour, municipality by municipality and hour by hour (DuckDB).
-- uses: hourly_heat_loss raw_prices mean_price
SELECT municipality_code, municipality, count(*) AS hours, count(price) AS priced_hours, sum(loss_kwh) FILTER (price IS NOT NULL) AS loss_kwh,
       sum(CAST(loss_kwh AS DOUBLE) * price) / 1000 AS hourly_cost_eur,
       CAST(sum(loss_kwh) FILTER (price IS NOT NULL) AS DOUBLE) * any_value(mean_price_eur_mwh) / 1000 AS flat_cost_eur
FROM hourly_heat_loss LEFT JOIN (
  SELECT CAST(timezone('Europe/Tallinn', ts) AS DATE) AS day, hour(timezone('Europe/Tallinn', ts)) AS hour, avg(price_eur_mwh) AS price
  FROM raw_prices WHERE price_eur_mwh IS NOT NULL GROUP BY ALL) USING (day, hour), mean_price
GROUP BY municipality_code, municipality
