-- Exact discrete first and third quartiles of both temperatures over the joined rows.
WITH j AS ({joined})
SELECT 'temp_max' AS column_name, CAST(0.25 AS DOUBLE) AS prob, quantile_disc(temp_max, 0.25) AS value FROM j
UNION ALL SELECT 'temp_max', CAST(0.75 AS DOUBLE), quantile_disc(temp_max, 0.75) FROM j
UNION ALL SELECT 'temp_min', CAST(0.25 AS DOUBLE), quantile_disc(temp_min, 0.25) FROM j
UNION ALL SELECT 'temp_min', CAST(0.75 AS DOUBLE), quantile_disc(temp_min, 0.75) FROM j
