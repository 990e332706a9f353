-- Daily heat loss per municipality, joined building by building then summed (DuckDB).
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
)
SELECT * FROM daily_heat_loss
