-- Register lines whose year or area text does not parse, with the reason (DuckDB).
WITH t AS (
  SELECT building_id, build_year, area_m2,
         NULLIF(regexp_replace(build_year, '^\s+|\s+$', '', 'g'), '') AS y,
         NULLIF(regexp_replace(area_m2, '^\s+|\s+$', '', 'g'), '') AS a
  FROM building_register
), p AS (
  SELECT *,
    y IS NOT NULL AND (NOT regexp_full_match(y, '[+-]?[0-9]+') OR TRY_CAST(y AS INTEGER) IS NULL) AS year_bad,
    a IS NOT NULL AND (NOT regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?')
                       OR abs(round(TRY_CAST(a AS DECIMAL(38,10)), 2)) >= 10000000000) AS area_bad
  FROM t
)
SELECT building_id, build_year, area_m2,
       CASE WHEN year_bad AND area_bad THEN 'bad_year_area'
            WHEN year_bad THEN 'bad_year' ELSE 'bad_area' END AS reason
FROM p WHERE year_bad OR area_bad
