-- IQR survivors that are also within the three-sigma fences of the survivors.
WITH s AS ({iqr_survivors}),
m AS (SELECT avg(temp_max) AS ma, coalesce(stddev_samp(temp_max), 0) AS sa,
             avg(temp_min) AS mb, coalesce(stddev_samp(temp_min), 0) AS sb FROM s)
SELECT s.* FROM s, m
WHERE s.temp_max BETWEEN ma - 3 * sa AND ma + 3 * sa
  AND s.temp_min BETWEEN mb - 3 * sb AND mb + 3 * sb
