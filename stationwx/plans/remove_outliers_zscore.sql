-- Joined rows within three standard deviations measured over all joined rows.
WITH j AS ({joined}),
m AS (SELECT avg(temp_max) AS ma, stddev_samp(temp_max) AS sa,
             avg(temp_min) AS mb, stddev_samp(temp_min) AS sb FROM j)
SELECT j.* FROM j, m
WHERE j.temp_max BETWEEN ma - 3 * sa AND ma + 3 * sa
  AND j.temp_min BETWEEN mb - 3 * sb AND mb + 3 * sb
