-- One row per station and day with each element's latest value.
WITH l AS ({feed_latest_readings})
SELECT station_id AS ID, obs_date AS DATE,
       max(value) FILTER (WHERE element = 'TMAX') AS TMAX,
       max(value) FILTER (WHERE element = 'TMIN') AS TMIN,
       max(value) FILTER (WHERE element = 'PRCP') AS PRCP,
       max(value) FILTER (WHERE element = 'SNOW') AS SNOW,
       max(value) FILTER (WHERE element = 'SNWD') AS SNWD,
       max(value) FILTER (WHERE element = 'EVAP') AS EVAP
FROM l GROUP BY station_id, obs_date
