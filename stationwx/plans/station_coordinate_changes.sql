-- Station keys with two or more complete coordinate pairs and their date span.
SELECT ID, count(DISTINCT CASE WHEN Latitude IS NOT NULL AND Longitude IS NOT NULL
                               THEN (Latitude, Longitude) END) AS pairs,
       min(DATE) AS first_date, max(DATE) AS last_date
FROM observations GROUP BY ID
HAVING count(DISTINCT CASE WHEN Latitude IS NOT NULL AND Longitude IS NOT NULL
                           THEN (Latitude, Longitude) END) >= 2
