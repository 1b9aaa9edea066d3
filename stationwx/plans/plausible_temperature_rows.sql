-- Observations with both temperatures between -90 and 60 degrees Celsius.
SELECT *, TMAX / 10 AS temp_max, TMIN / 10 AS temp_min FROM observations
WHERE TMAX / 10 BETWEEN -90.0 AND 60.0 AND TMIN / 10 BETWEEN -90.0 AND 60.0
