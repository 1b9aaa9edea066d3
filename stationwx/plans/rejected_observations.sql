-- Joined rows the cleaning drops, with the first stage that drops them.
WITH j AS ({joined}),
q AS (SELECT quantile_disc(temp_max, 0.25) AS a1, quantile_disc(temp_max, 0.75) AS a3,
             quantile_disc(temp_min, 0.25) AS b1, quantile_disc(temp_min, 0.75) AS b3 FROM j),
t AS (SELECT j.*, coalesce(j.temp_max BETWEEN a1 - 1.5 * (a3 - a1) AND a3 + 1.5 * (a3 - a1)
                  AND j.temp_min BETWEEN b1 - 1.5 * (b3 - b1) AND b3 + 1.5 * (b3 - b1), false) AS iqr_ok
      FROM j, q),
m AS (SELECT avg(temp_max) AS ma, coalesce(stddev_samp(temp_max), 0) AS sa,
             avg(temp_min) AS mb, coalesce(stddev_samp(temp_min), 0) AS sb FROM t WHERE iqr_ok),
r AS (SELECT t.*, CASE
        WHEN NOT iqr_ok THEN 'iqr'
        WHEN NOT coalesce(temp_max BETWEEN ma - 3 * sa AND ma + 3 * sa
                          AND temp_min BETWEEN mb - 3 * sb AND mb + 3 * sb, false) THEN 'zscore'
        WHEN Precipitation IS NULL THEN 'incomplete' END AS reason
      FROM t, m)
SELECT ID, DATE, temp_max, temp_min, Precipitation, Latitude, Longitude,
       CAST(round(Elevation) AS BIGINT) AS Elevation, Location, reason
FROM r WHERE reason IS NOT NULL
