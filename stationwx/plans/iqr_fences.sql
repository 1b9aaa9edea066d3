-- Tukey fences of both temperatures from their exact quartiles.
WITH j AS ({joined}),
q AS (SELECT quantile_disc(temp_max, 0.25) AS a1, quantile_disc(temp_max, 0.75) AS a3,
             quantile_disc(temp_min, 0.25) AS b1, quantile_disc(temp_min, 0.75) AS b3 FROM j)
SELECT 'temp_max' AS column_name, a1 - 1.5 * (a3 - a1) AS lower, a3 + 1.5 * (a3 - a1) AS upper FROM q
UNION ALL SELECT 'temp_min', b1 - 1.5 * (b3 - b1), b3 + 1.5 * (b3 - b1) FROM q
