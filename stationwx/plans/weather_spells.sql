-- Runs of three or more consecutive dates of one kind, from exact sums of tenths.
WITH r AS (SELECT DISTINCT ID, DATE, temp_max, temp_min, Precipitation FROM ({clean_observations})),
d AS (SELECT ID, DATE, avg(temp_max) AS hi, avg(temp_min) AS lo, count(*) AS n,
             sum(CAST(round(temp_max * 10) AS BIGINT)) AS hi_tenths,
             sum(CAST(round(temp_min * 10) AS BIGINT)) AS lo_tenths, sum(Precipitation) AS rain
      FROM r GROUP BY ID, DATE),
k AS (SELECT ID, DATE, 'heat' AS kind, hi AS peak FROM d WHERE hi_tenths >= 300 * n
      UNION ALL SELECT ID, DATE, 'frost', lo FROM d WHERE lo_tenths < 0
      UNION ALL SELECT ID, DATE, 'dry', NULL FROM d WHERE rain < 10 * n),
g AS (SELECT *, DATE - CAST(row_number() OVER (PARTITION BY ID, kind ORDER BY DATE) AS INTEGER) AS run FROM k)
SELECT ID, kind, min(DATE) AS first_date, max(DATE) AS last_date, count(*) AS days,
       CASE kind WHEN 'heat' THEN max(peak) ELSE min(peak) END AS peak
FROM g GROUP BY ID, kind, run HAVING count(*) >= 3
