-- Complete coordinate pairs reported under two or more station keys.
SELECT Latitude, Longitude, count(DISTINCT ID) AS ids, count(*) AS rows
FROM observations WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL
GROUP BY Latitude, Longitude HAVING count(DISTINCT ID) >= 2
