-- Repeated keys in the lookup tables (DuckDB).
SELECT 'municipality_renames' AS table_name, 'old_name' AS key_column, old_name AS key_value, count(*) AS copies
FROM municipality_renames GROUP BY old_name HAVING count(*) > 1
UNION ALL SELECT 'municipalities', 'municipality_code', CAST(municipality_code AS VARCHAR), count(*)
FROM municipalities GROUP BY municipality_code HAVING count(*) > 1
UNION ALL SELECT 'municipalities', 'municipality', municipality, count(*)
FROM municipalities GROUP BY municipality HAVING count(*) > 1
UNION ALL SELECT 'station_map', 'municipality_code', CAST(municipality_code AS VARCHAR), count(*)
FROM station_map GROUP BY municipality_code HAVING count(*) > 1
UNION ALL SELECT 'weather_stations', 'station', station, count(*)
FROM weather_stations GROUP BY station HAVING count(*) > 1
