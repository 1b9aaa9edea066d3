-- The slope over years within calendar months: both variables less their month's mean.
WITH d AS (
  SELECT ID, DATE, year(DATE) - avg(year(DATE)) OVER m AS x,
         temp_max - avg(temp_max) OVER m AS hi, temp_min - avg(temp_min) OVER m AS lo
  FROM ({station_climate_anomalies})
  WINDOW m AS (PARTITION BY ID, month(DATE)))
SELECT ID, count(*) AS days, min(DATE) AS first_date, max(DATE) AS last_date,
       10 * sum(x * hi) / sum(x * x) AS temp_max_trend, 10 * sum(x * lo) / sum(x * x) AS temp_min_trend
FROM d GROUP BY ID HAVING sum(x * x) > 1e-6
