-- Joined rows inside both Tukey fences.
WITH j AS ({joined}),
q AS (SELECT quantile_disc(temp_max, 0.25) AS a1, quantile_disc(temp_max, 0.75) AS a3,
             quantile_disc(temp_min, 0.25) AS b1, quantile_disc(temp_min, 0.75) AS b3 FROM j)
SELECT j.* FROM j, q
WHERE j.temp_max BETWEEN a1 - 1.5 * (a3 - a1) AND a3 + 1.5 * (a3 - a1)
  AND j.temp_min BETWEEN b1 - 1.5 * (b3 - b1) AND b3 + 1.5 * (b3 - b1)
