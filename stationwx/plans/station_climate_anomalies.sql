-- Each clean station day's departure from its station's mean for the calendar month.
SELECT d.*, temp_max - mean_temp_max AS temp_max_anomaly, temp_min - mean_temp_min AS temp_min_anomaly,
       Precipitation - mean_precipitation AS precipitation_anomaly, days
FROM (
    SELECT ID, DATE, avg(temp_max) AS temp_max, avg(temp_min) AS temp_min,
           avg(Precipitation) AS Precipitation
    FROM (SELECT DISTINCT ID, DATE, temp_max, temp_min, Precipitation FROM ({clean_observations}))
    GROUP BY ID, DATE
) d
JOIN ({station_monthly_climate}) m ON m.ID = d.ID AND m.month = month(d.DATE)
