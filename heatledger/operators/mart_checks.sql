-- The 33 checks on the four heat marts (DuckDB).
-- The window starts 365 days before 2026-04-01.
WITH t AS (
  SELECT building_id, municipality, energy_label,
         NULLIF(regexp_replace(build_year, '^\s+|\s+$', '', 'g'), '') AS y,
         NULLIF(regexp_replace(area_m2, '^\s+|\s+$', '', 'g'), '') AS a
  FROM building_register
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') THEN TRY_CAST(y AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN round(TRY_CAST(a AS DECIMAL(38,10)), 2) END AS area
  FROM t
), accepted AS (
  SELECT building_id, year AS build_year, CAST(area AS DECIMAL(12,2)) AS area_m2, municipality, energy_label
  FROM parsed
  WHERE (y IS NULL OR year IS NOT NULL) AND (a IS NULL OR (area IS NOT NULL AND abs(area) < 10000000000))
), valid AS (
  SELECT building_id, build_year, area_m2, trim(municipality, ' ') AS municipality,
         regexp_replace(energy_label, '(?s) \(.*\)', '') AS energy_label
  FROM accepted
  WHERE build_year BETWEEN 1800 AND 2026 AND area_m2 > 0 AND area_m2 < 100000 AND municipality IS NOT NULL
), dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY building_id ORDER BY area_m2 DESC,
        build_year ASC NULLS LAST, municipality ASC NULLS LAST, energy_label ASC NULLS LAST) AS rn
    FROM valid) WHERE rn = 1
), buildings AS (
  SELECT d.building_id, d.build_year, d.area_m2, COALESCE(r.new_name, d.municipality) AS municipality,
         d.energy_label, CAST(COALESCE(m.municipality_code, 0) AS INTEGER) AS municipality_code,
         CAST(CASE WHEN d.build_year BETWEEN 1800 AND 1919 THEN 1.80
              WHEN d.build_year BETWEEN 1920 AND 1940 THEN 1.70
              WHEN d.build_year BETWEEN 1941 AND 1960 THEN 1.60
              WHEN d.build_year BETWEEN 1961 AND 1970 THEN 1.40
              WHEN d.build_year BETWEEN 1971 AND 1980 THEN 1.20
              WHEN d.build_year BETWEEN 1981 AND 1990 THEN 1.00
              WHEN d.build_year BETWEEN 1991 AND 2000 THEN 0.80
              WHEN d.build_year BETWEEN 2001 AND 2005 THEN 0.60
              WHEN d.build_year BETWEEN 2006 AND 2010 THEN 0.50
              WHEN d.build_year BETWEEN 2011 AND 2015 THEN 0.40
              WHEN d.build_year BETWEEN 2016 AND 2020 THEN 0.30
              WHEN d.build_year >= 2021 THEN 0.25 END AS DECIMAL(3,2)) AS u_value
  FROM dedup d
  LEFT JOIN municipality_renames r ON d.municipality = r.old_name
  LEFT JOIN municipalities m ON COALESCE(r.new_name, d.municipality) = m.municipality
),
wp AS (
  SELECT DISTINCT payload_seq, station, body FROM weather_payloads WHERE json_valid(body)
), arr AS (
  SELECT payload_seq, station,
         CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS times,
         CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) AS temps
  FROM wp WHERE json_type(body, '$.hourly') = 'OBJECT'
), w_entries AS (
  SELECT payload_seq, station, pos, times[pos + 1] AS t,
         CAST(CAST(temps[pos + 1] AS VARCHAR) AS DECIMAL(38,18)) AS x
  FROM (SELECT *, unnest(range(least(len(times), len(temps)))) AS pos FROM arr)
), w_decoded AS (
  SELECT payload_seq, station, pos,
         CAST(substr(t, 1, 10) AS DATE) AS day, CAST(substr(t, 12, 2) AS SMALLINT) AS hour,
         CAST(CASE WHEN x * 10 - floor(x * 10) > 0.5 THEN floor(x * 10) + 1
                   WHEN x * 10 - floor(x * 10) < 0.5 THEN floor(x * 10)
                   WHEN floor(x * 10) % 2 = 0 THEN floor(x * 10)
                   ELSE floor(x * 10) + 1 END / 10 AS DECIMAL(4,1)) AS temp_c
  FROM w_entries WHERE regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
), weather AS (
  SELECT station, day, hour, temp_c FROM (
    SELECT *, row_number() OVER (PARTITION BY station, day, hour ORDER BY payload_seq, pos) AS rn
    FROM w_decoded) WHERE rn = 1
), daily_temperature AS (
  SELECT station, day,
         CAST(sign(sum(CAST(temp_c * 10 AS BIGINT))) * ((2 * abs(sum(CAST(temp_c * 10 AS BIGINT))) + count(*)) // (2 * count(*))) / 10
              AS DECIMAL(4,1)) AS mean_temp_c
  FROM weather WHERE temp_c IS NOT NULL GROUP BY station, day
),
daily_heat_loss AS (
  SELECT b.municipality_code, b.municipality, t.day, t.mean_temp_c,
         count(DISTINCT b.building_id) AS buildings,
         CAST(sum(b.area_m2) AS DECIMAL(22,2)) AS total_area_m2,
         CAST(sum(b.u_value * b.area_m2 * greatest(21 - t.mean_temp_c, 0) * 0.024) AS DECIMAL(30,8)) AS loss_kwh
  FROM buildings b
  JOIN station_map s ON s.municipality_code = b.municipality_code
  JOIN daily_temperature t ON t.station = s.station
  WHERE b.u_value IS NOT NULL AND t.day >= DATE '2025-04-01'
  GROUP BY b.municipality_code, b.municipality, t.day, t.mean_temp_c
),
g_sp AS (
  SELECT DISTINCT payload_seq, body FROM grid_payloads WHERE json_valid(body)
), g_ok AS (
  SELECT payload_seq, body FROM g_sp
  WHERE json_type(body, '$.success') = 'BOOLEAN' AND CAST(json_extract(body, '$.success') AS BOOLEAN)
    AND json_type(body, '$.data.real') = 'ARRAY'
), g_entries AS (
  SELECT payload_seq, pos, json_extract(body, '$.data.real[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data.real') AS BIGINT))) AS pos FROM g_ok)
), g_typed AS (
  SELECT payload_seq, pos,
         CASE WHEN json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                OR (json_type(e, '$.timestamp') = 'DOUBLE'
                    AND CAST(json_extract(e, '$.timestamp') AS DOUBLE) = floor(CAST(json_extract(e, '$.timestamp') AS DOUBLE)))
              THEN to_timestamp(CAST(CAST(json_extract(e, '$.timestamp') AS DOUBLE) AS BIGINT)) END AS ts,
         TRY_CAST(CASE WHEN json_type(e, '$.consumption') = 'VARCHAR'
                       THEN CAST(TRY_CAST(json_extract_string(e, '$.consumption') AS DOUBLE) AS VARCHAR)
                       ELSE json_extract_string(e, '$.consumption') END AS DECIMAL(38,18)) AS x
  FROM g_entries
), g_decoded AS (
  SELECT payload_seq, pos, ts,
         CAST(CASE WHEN x * 100 - floor(x * 100) > 0.5 THEN floor(x * 100) + 1
                   WHEN x * 100 - floor(x * 100) < 0.5 THEN floor(x * 100)
                   WHEN floor(x * 100) % 2 = 0 THEN floor(x * 100)
                   ELSE floor(x * 100) + 1 END / 100 AS DECIMAL(8,2)) AS consumption_mwh
  FROM g_typed WHERE ts IS NOT NULL
), g_series AS (
  SELECT ts, consumption_mwh FROM (
    SELECT *, row_number() OVER (PARTITION BY ts ORDER BY payload_seq, pos) AS rn FROM g_decoded)
  WHERE rn = 1
),
daily_consumption AS (
  SELECT CAST(timezone('Europe/Tallinn', ts) AS DATE) AS day, CAST(sum(consumption_mwh) AS DECIMAL(18,2)) AS consumption_mwh
  FROM g_series WHERE consumption_mwh IS NOT NULL GROUP BY 1
),
sp AS (
  SELECT DISTINCT payload_seq, body FROM price_payloads WHERE json_valid(body)
), ok AS (
  SELECT payload_seq, body FROM sp
  WHERE json_type(body, '$.success') = 'BOOLEAN' AND CAST(json_extract(body, '$.success') AS BOOLEAN)
    AND json_type(body, '$.data.ee') = 'ARRAY'
), entries AS (
  SELECT payload_seq, pos, json_extract(body, '$.data.ee[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data.ee') AS BIGINT))) AS pos FROM ok)
), typed AS (
  SELECT payload_seq, pos,
         CASE WHEN json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                OR (json_type(e, '$.timestamp') = 'DOUBLE'
                    AND CAST(json_extract(e, '$.timestamp') AS DOUBLE) = floor(CAST(json_extract(e, '$.timestamp') AS DOUBLE)))
              THEN to_timestamp(CAST(CAST(json_extract(e, '$.timestamp') AS DOUBLE) AS BIGINT)) END AS ts,
         TRY_CAST(CASE WHEN json_type(e, '$.price') = 'VARCHAR'
                       THEN CAST(TRY_CAST(json_extract_string(e, '$.price') AS DOUBLE) AS VARCHAR)
                       ELSE json_extract_string(e, '$.price') END AS DECIMAL(38,18)) AS x
  FROM entries
), decoded AS (
  SELECT payload_seq, pos, ts,
         CAST(CASE WHEN x * 100 - floor(x * 100) > 0.5 THEN floor(x * 100) + 1
                   WHEN x * 100 - floor(x * 100) < 0.5 THEN floor(x * 100)
                   WHEN floor(x * 100) % 2 = 0 THEN floor(x * 100)
                   ELSE floor(x * 100) + 1 END / 100 AS DECIMAL(6,2)) AS price_eur_mwh
  FROM typed WHERE ts IS NOT NULL
), series AS (
  SELECT ts, price_eur_mwh FROM (
    SELECT *, row_number() OVER (PARTITION BY ts ORDER BY payload_seq, pos) AS rn FROM decoded)
  WHERE rn = 1
)
, daily_price AS (
  SELECT CAST(timezone('Europe/Tallinn', ts) AS DATE) AS day,
         CAST(sign(sum(CAST(price_eur_mwh * 100 AS BIGINT))) * ((2 * abs(sum(CAST(price_eur_mwh * 100 AS BIGINT))) + count(*)) // (2 * count(*))) / 100
              AS DECIMAL(6,2)) AS mean_price_eur_mwh
  FROM series WHERE price_eur_mwh IS NOT NULL GROUP BY 1
),
totals AS (
  SELECT municipality_code, municipality, max(buildings) AS buildings, max(total_area_m2) AS total_area_m2,
         CAST(sum(loss_kwh) AS DECIMAL(38,8)) AS loss_kwh,
         CAST(sum(loss_kwh) * 100000000 AS HUGEINT) AS lx, CAST(max(total_area_m2) * 100 AS HUGEINT) AS ax
  FROM daily_heat_loss GROUP BY municipality_code, municipality
), price AS (
  SELECT count(*) AS n, CAST(sum(mean_price_eur_mwh) * 100 AS HUGEINT) AS sx FROM daily_price
), q AS (
  SELECT t.*, p.n, p.sx, greatest(t.lx - 50 * t.ax * 1000000, 0) AS ex FROM totals t, price p
),
potential AS (
SELECT municipality_code, municipality, buildings, total_area_m2, loss_kwh,
  CAST(sign(lx) * ((2 * abs(lx) + ax * 10000) // (2 * ax * 10000)) / 100 AS DECIMAL(20,2)) AS intensity_kwh_m2,
  CASE WHEN n > 0 THEN CAST(sign(lx * sx) * ((2 * abs(lx * sx) + CAST(10000000000000 AS HUGEINT) * n) // (2 * CAST(10000000000000 AS HUGEINT) * n)) AS DECIMAL(38,0)) END AS cost_eur,
  CASE WHEN n > 0 THEN CAST(sign(ex * sx) * ((2 * abs(ex * sx) + CAST(10000000000000 AS HUGEINT) * n) // (2 * CAST(10000000000000 AS HUGEINT) * n)) AS DECIMAL(38,0)) END AS saving_eur,
  CASE WHEN n > 0 THEN CAST(sign(sx) * ((2 * abs(sx) + n) // (2 * n)) / 100 AS DECIMAL(10,2)) END AS mean_price_eur_mwh
FROM q
), compared AS (
  SELECT m.day, m.model_kwh, CAST(c.consumption_mwh * 1000 AS DECIMAL(22,2)) AS actual_kwh,
         CAST(abs(m.model_kwh - c.consumption_mwh * 1000) AS DECIMAL(38,8)) AS abs_error_kwh
  FROM (SELECT day, CAST(sum(loss_kwh) AS DECIMAL(38,8)) AS model_kwh FROM daily_heat_loss GROUP BY day) m
  JOIN daily_consumption c ON c.day = m.day
),
s AS (
  SELECT count(*) AS n,
    covar_pop(CAST(model_kwh AS DOUBLE), CAST(actual_kwh AS DOUBLE))
      / NULLIF(stddev_pop(CAST(model_kwh AS DOUBLE)) * stddev_pop(CAST(actual_kwh AS DOUBLE)), 0) AS r,
    CAST(sum(model_kwh) * 100000000 AS HUGEINT) AS mx, CAST(sum(actual_kwh) * 100 AS HUGEINT) AS ax,
    CAST(sum(abs_error_kwh) * 100000000 AS HUGEINT) AS ex
  FROM compared
),
validation AS (
SELECT n AS days, CAST(round(r, 4) AS DECIMAL(5,4)) AS r, CAST(round(r * r, 4) AS DECIMAL(5,4)) AS r2,
  CASE WHEN n > 0 THEN CAST(sign(mx) * ((2 * abs(mx) + 100000000 * n) // (2 * 100000000 * n)) AS DECIMAL(38,0)) END AS mean_model_kwh,
  CASE WHEN n > 0 THEN CAST(sign(ax) * ((2 * abs(ax) + 100 * n) // (2 * 100 * n)) AS DECIMAL(38,0)) END AS mean_actual_kwh,
  CASE WHEN n > 0 THEN CAST(sign(ex) * ((2 * abs(ex) + 100000000 * n) // (2 * 100000000 * n)) AS DECIMAL(38,0)) END AS mae_kwh,
  CASE WHEN ax <> 0 THEN CAST(sign(ex * ax) * ((2 * abs(ex) + abs(ax) * 1000) // (2 * abs(ax) * 1000)) / 10 AS DECIMAL(10,1)) END AS error_pct
FROM s
),
sensitivity AS (
SELECT municipality_code, municipality,
  CAST(round(covar_pop(CAST(mean_temp_c AS DOUBLE), CAST(loss_kwh AS DOUBLE))
       / NULLIF(stddev_pop(CAST(mean_temp_c AS DOUBLE)) * stddev_pop(CAST(loss_kwh AS DOUBLE)), 0), 4) AS DECIMAL(5,4)) AS r,
  count(*) AS days
FROM daily_heat_loss GROUP BY municipality_code, municipality HAVING count(*) >= 30
),
intensity AS (
  SELECT *, CAST(sign(CAST(loss_kwh * 100000000 AS HUGEINT)) * ((2 * abs(CAST(loss_kwh * 100000000 AS HUGEINT)) + CAST(total_area_m2 * 100 AS HUGEINT) * 1000)
         // (2 * CAST(total_area_m2 * 100 AS HUGEINT) * 1000)) / 1000 AS DECIMAL(20,3)) AS intensity_kwh_m2
  FROM daily_heat_loss
),
r AS (
  SELECT 'daily_intensity.municipality_code.not_null' AS check_name, count(*) FILTER (WHERE municipality_code IS NULL) AS failures, 'error' AS severity FROM intensity
  UNION ALL SELECT 'daily_intensity.buildings.not_null' AS check_name, count(*) FILTER (WHERE buildings IS NULL) AS failures, 'error' AS severity FROM intensity
  UNION ALL SELECT 'daily_intensity.total_area_m2.not_null' AS check_name, count(*) FILTER (WHERE total_area_m2 IS NULL) AS failures, 'error' AS severity FROM intensity
  UNION ALL SELECT 'daily_intensity.loss_kwh.not_null' AS check_name, count(*) FILTER (WHERE loss_kwh IS NULL) AS failures, 'error' AS severity FROM intensity
  UNION ALL SELECT 'daily_intensity.intensity_kwh_m2.not_null' AS check_name, count(*) FILTER (WHERE intensity_kwh_m2 IS NULL) AS failures, 'error' AS severity FROM intensity
  UNION ALL SELECT 'daily_intensity.municipality_code_day.unique', (SELECT count(*) FROM (SELECT municipality_code, day FROM intensity WHERE municipality_code IS NOT NULL AND day IS NOT NULL GROUP BY ALL HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'daily_intensity.buildings.positive', count(*) FILTER (WHERE buildings <= 0), 'error' FROM intensity
  UNION ALL SELECT 'daily_intensity.total_area_m2.positive', count(*) FILTER (WHERE total_area_m2 <= 0), 'error' FROM intensity
  UNION ALL SELECT 'daily_intensity.loss_kwh.not_negative', count(*) FILTER (WHERE loss_kwh < 0), 'error' FROM intensity
  UNION ALL SELECT 'daily_intensity.intensity_kwh_m2.not_negative', count(*) FILTER (WHERE intensity_kwh_m2 < 0), 'error' FROM intensity
  UNION ALL SELECT 'weather_sensitivity.municipality_code.not_null' AS check_name, count(*) FILTER (WHERE municipality_code IS NULL) AS failures, 'error' AS severity FROM sensitivity
  UNION ALL SELECT 'weather_sensitivity.r.not_null' AS check_name, count(*) FILTER (WHERE r IS NULL) AS failures, 'error' AS severity FROM sensitivity
  UNION ALL SELECT 'weather_sensitivity.days.not_null' AS check_name, count(*) FILTER (WHERE days IS NULL) AS failures, 'error' AS severity FROM sensitivity
  UNION ALL SELECT 'weather_sensitivity.municipality_code.unique', (SELECT count(*) FROM (SELECT municipality_code FROM sensitivity WHERE municipality_code IS NOT NULL GROUP BY ALL HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'weather_sensitivity.days.positive', count(*) FILTER (WHERE days <= 0), 'error' FROM sensitivity
  UNION ALL SELECT 'weather_sensitivity.r.range', count(*) FILTER (WHERE r < -1 OR r > 1), 'error' FROM sensitivity
  UNION ALL SELECT 'renovation_potential.municipality_code.not_null' AS check_name, count(*) FILTER (WHERE municipality_code IS NULL) AS failures, 'error' AS severity FROM potential
  UNION ALL SELECT 'renovation_potential.intensity_kwh_m2.not_null' AS check_name, count(*) FILTER (WHERE intensity_kwh_m2 IS NULL) AS failures, 'error' AS severity FROM potential
  UNION ALL SELECT 'renovation_potential.cost_eur.not_null' AS check_name, count(*) FILTER (WHERE cost_eur IS NULL) AS failures, 'error' AS severity FROM potential
  UNION ALL SELECT 'renovation_potential.saving_eur.not_null' AS check_name, count(*) FILTER (WHERE saving_eur IS NULL) AS failures, 'error' AS severity FROM potential
  UNION ALL SELECT 'renovation_potential.mean_price_eur_mwh.not_null' AS check_name, count(*) FILTER (WHERE mean_price_eur_mwh IS NULL) AS failures, 'error' AS severity FROM potential
  UNION ALL SELECT 'renovation_potential.municipality_code.unique', (SELECT count(*) FROM (SELECT municipality_code FROM potential WHERE municipality_code IS NOT NULL GROUP BY ALL HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'renovation_potential.intensity_kwh_m2.positive', count(*) FILTER (WHERE intensity_kwh_m2 <= 0), 'error' FROM potential
  UNION ALL SELECT 'renovation_potential.mean_price_eur_mwh.positive', count(*) FILTER (WHERE mean_price_eur_mwh <= 0), 'error' FROM potential
  UNION ALL SELECT 'renovation_potential.cost_eur.not_negative', count(*) FILTER (WHERE cost_eur < 0), 'error' FROM potential
  UNION ALL SELECT 'renovation_potential.saving_eur.not_negative', count(*) FILTER (WHERE saving_eur < 0), 'error' FROM potential
  UNION ALL SELECT 'model_validation.days.not_null' AS check_name, count(*) FILTER (WHERE days IS NULL) AS failures, 'error' AS severity FROM validation
  UNION ALL SELECT 'model_validation.r.not_null' AS check_name, count(*) FILTER (WHERE r IS NULL) AS failures, 'warn' AS severity FROM validation
  UNION ALL SELECT 'model_validation.error_pct.not_null' AS check_name, count(*) FILTER (WHERE error_pct IS NULL) AS failures, 'warn' AS severity FROM validation
  UNION ALL SELECT 'model_validation.days.positive', count(*) FILTER (WHERE days <= 0), 'warn' FROM validation
  UNION ALL SELECT 'model_validation.error_pct.not_negative', count(*) FILTER (WHERE error_pct < 0), 'error' FROM validation
  UNION ALL SELECT 'model_validation.r.range', count(*) FILTER (WHERE r < -1 OR r > 1), 'error' FROM validation
  UNION ALL SELECT 'model_validation.r2.range', count(*) FILTER (WHERE r2 < 0 OR r2 > 1), 'error' FROM validation
)
SELECT check_name, failures, severity, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM r
