-- Feed temperatures beyond three deviations of their station's monthly mean.
WITH d AS (SELECT * FROM ({station_climate_anomalies})),
u AS (SELECT ID, month(DATE) AS month, 'TMAX' AS element, avg(temp_max) AS monthly_mean, stddev_samp(temp_max) AS sd FROM d GROUP BY ALL
      UNION ALL
      SELECT ID, month(DATE), 'TMIN', avg(temp_min), stddev_samp(temp_min) FROM d GROUP BY ALL)
SELECT msg_id, station_id, obs_date, f.element, value / 10 AS temperature, monthly_mean, received_at
FROM ({ingest_reading_feed}) f
JOIN u ON u.ID = f.station_id AND u.month = month(obs_date) AND u.element = f.element
WHERE abs(value / 10 - monthly_mean) > 3 * sd
