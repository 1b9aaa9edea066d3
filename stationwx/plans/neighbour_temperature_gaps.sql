-- Brute force: on every date each station against each other station within 75 km.
WITH d AS MATERIALIZED (SELECT ID, DATE, temp_max_anomaly, temp_min_anomaly FROM ({station_climate_anomalies})),
p AS MATERIALIZED (SELECT DISTINCT ID, DATE, Latitude, Longitude FROM ({clean_observations})
                   WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL),
links AS (
  SELECT DISTINCT a.ID, a.DATE, b.ID AS near_ID
  FROM p a JOIN p b ON a.DATE = b.DATE AND a.ID <> b.ID
  WHERE 2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
          pow(sin((radians(b.Latitude) - radians(a.Latitude)) / 2), 2)
          + cos(radians(a.Latitude)) * cos(radians(b.Latitude))
            * pow(sin((radians(b.Longitude) - radians(a.Longitude)) / 2), 2))))) <= 75.0)
SELECT d.ID, d.DATE, count(*) AS neighbours,
       any_value(d.temp_max_anomaly) - avg(n.temp_max_anomaly) AS temp_max_gap,
       any_value(d.temp_min_anomaly) - avg(n.temp_min_anomaly) AS temp_min_gap
FROM d JOIN links l ON l.ID = d.ID AND l.DATE = d.DATE
JOIN d n ON n.ID = l.near_ID AND n.DATE = l.DATE
GROUP BY d.ID, d.DATE
