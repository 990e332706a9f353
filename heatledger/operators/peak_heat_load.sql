-- Peak heat load per municipality and its part in the national peak (DuckDB).
-- uses: hourly_heat_loss
SELECT municipality_code, municipality, count(*) AS hours, sum(loss_kwh) AS loss_kwh, max(loss_kwh) AS peak_kwh,
       first(day ORDER BY loss_kwh DESC, day, hour) AS peak_day, first(hour ORDER BY loss_kwh DESC, day, hour) AS peak_hour,
       CAST(sum(loss_kwh) AS DOUBLE) / nullif(CAST(max(loss_kwh) AS DOUBLE), 0) AS full_load_hours,
       max(loss_kwh) FILTER ((day, hour) = top) AS national_peak_kwh,
       CAST(max(loss_kwh) FILTER ((day, hour) = top) AS DOUBLE) / nullif(CAST(max(loss_kwh) AS DOUBLE), 0) AS coincidence
FROM hourly_heat_loss, (
  SELECT first((day, hour) ORDER BY total DESC, day, hour) AS top
  FROM (SELECT day, hour, sum(loss_kwh) AS total FROM hourly_heat_loss GROUP BY ALL
        HAVING count(*) = (SELECT count(DISTINCT (municipality_code, municipality)) FROM hourly_heat_loss)))
GROUP BY municipality_code, municipality
