-- Number of distinct coordinate pairs, pairs with NULLs included.
SELECT count(*) AS stations FROM (SELECT DISTINCT Latitude, Longitude FROM observations)
