-- Per station key and calendar month: clean days and means of the daily readings.
SELECT ID, month(DATE) AS month, count(*) AS days,
       avg(temp_max) AS mean_temp_max, avg(temp_min) AS mean_temp_min,
       avg(Precipitation) AS mean_precipitation
FROM (
    SELECT ID, DATE, avg(temp_max) AS temp_max, avg(temp_min) AS temp_min,
           avg(Precipitation) AS Precipitation
    FROM (SELECT DISTINCT ID, DATE, temp_max, temp_min, Precipitation FROM ({clean_observations}))
    GROUP BY ID, DATE
)
GROUP BY ID, month(DATE)
