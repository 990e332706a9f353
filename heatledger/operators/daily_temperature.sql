-- Daily mean temperature per station from the first-arrived hourly readings (DuckDB).
WITH wp AS (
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
)
SELECT * FROM daily_temperature
