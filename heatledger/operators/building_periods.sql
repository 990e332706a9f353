-- Construction period and U-value from the band table (DuckDB).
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
)
SELECT b.building_id, b.build_year, u.period, CAST(u.u_value AS DECIMAL(3,2)) AS u_value
FROM buildings b LEFT JOIN uvalue_bands u ON b.build_year BETWEEN u.year_min AND u.year_max
