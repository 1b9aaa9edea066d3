-- Size of each stage of the batch run: catalog rows, clean rows, stations.
SELECT 'catalog' AS stage, count(*) AS value FROM ({catalog})
UNION ALL SELECT 'clean', count(*) FROM ({clean_observations})
UNION ALL SELECT 'stations', (SELECT stations FROM ({count_stations}))
