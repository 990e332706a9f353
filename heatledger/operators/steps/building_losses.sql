-- Loss of every building over the trailing year, summed day by day (DuckDB).
-- uses: clean_buildings daily_temperature
SELECT b.*, s.station, CAST(sum(CAST(b.u_value * b.area_m2 AS DECIMAL(16,4)) * greatest(21 - t.mean_temp_c, 0) * 0.024) AS DECIMAL(38,8)) AS loss_kwh
FROM clean_buildings b JOIN station_map s USING (municipality_code) JOIN daily_temperature t USING (station)
WHERE t.day >= DATE '2025-04-01' AND b.u_value IS NOT NULL
GROUP BY ALL
