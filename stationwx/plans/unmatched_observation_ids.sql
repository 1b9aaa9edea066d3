-- Observation station keys with no catalog line, with their row counts.
SELECT ID, count(*) AS rows FROM observations
WHERE ID NOT IN (SELECT station_id FROM ({catalog}) WHERE station_id IS NOT NULL)
GROUP BY ID
