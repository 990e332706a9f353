-- Measured consumption by hour of the day against modelled heat loss (DuckDB).
-- uses: hourly_heat_loss raw_consumption
SELECT hour, count(*) AS pairs, regr_intercept(y, x) AS base_load_kwh, regr_slope(y, x) AS slope,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r2, regr_slope(y, x) * sum(x) / nullif(sum(y), 0) AS heating_share
FROM (SELECT CAST(timezone('Europe/Tallinn', ts) AS DATE) AS day, hour(timezone('Europe/Tallinn', ts)) AS hour, CAST(consumption_mwh AS DOUBLE) * 1000 AS y
      FROM raw_consumption WHERE consumption_mwh IS NOT NULL)
JOIN (SELECT day, hour, CAST(sum(loss_kwh) AS DOUBLE) AS x FROM hourly_heat_loss GROUP BY ALL
      HAVING count(*) = (SELECT count(DISTINCT (municipality_code, municipality)) FROM hourly_heat_loss)) USING (day, hour)
GROUP BY hour
