-- Station-days with two or more rows, and how many different rows they hold.
WITH d AS (SELECT ID, DATE, TMAX, TMIN, EVAP, PRCP, SNOW, SNWD, Latitude, Longitude, Elevation,
                  count(*) AS copies
           FROM observations GROUP BY ALL)
SELECT ID, DATE, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows
FROM d GROUP BY ID, DATE HAVING sum(copies) >= 2
