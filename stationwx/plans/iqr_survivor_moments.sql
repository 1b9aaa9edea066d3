-- Mean and sample standard deviation of both temperatures over the IQR survivors.
WITH s AS ({iqr_survivors})
SELECT 'temp_max' AS column_name, avg(temp_max) AS mean,
       CASE WHEN count(temp_max) = 1 THEN 0 ELSE stddev_samp(temp_max) END AS stddev FROM s
UNION ALL
SELECT 'temp_min', avg(temp_min),
       CASE WHEN count(temp_min) = 1 THEN 0 ELSE stddev_samp(temp_min) END FROM s
