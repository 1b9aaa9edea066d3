-- Mean weather and anomalies per state, year and month; a station counts once per state.
WITH s AS (
  SELECT DISTINCT regexp_replace(substring(line, 1, 11), '^\s+|\s+$', '', 'g') AS station_id,
         regexp_replace(substring(line, 39, 2), '^\s+|\s+$', '', 'g') AS state
  FROM station_lines WHERE line NOT IN (SELECT line FROM ({catalog_malformed_lines})) AND state <> '')
SELECT s.state, year(DATE) AS year, month(DATE) AS month, count(DISTINCT ID) AS stations,
       count(*) AS station_days, avg(temp_max) AS temp_max, avg(temp_min) AS temp_min,
       avg(Precipitation) AS Precipitation, avg(temp_max_anomaly) AS temp_max_anomaly,
       avg(temp_min_anomaly) AS temp_min_anomaly, avg(precipitation_anomaly) AS precipitation_anomaly
FROM ({station_climate_anomalies}) LEFT JOIN s ON s.station_id = ID
GROUP BY ALL
