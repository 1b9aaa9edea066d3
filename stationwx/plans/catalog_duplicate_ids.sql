-- Station keys listed on two or more catalog lines.
SELECT station_id, count(*) AS lines FROM ({catalog})
WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) >= 2
