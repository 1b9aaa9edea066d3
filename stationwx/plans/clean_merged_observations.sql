-- Clean observations after the feed's latest daily readings are merged in by station and day.
WITH merged_observations AS ({feed_merge_into_observations})
SELECT * FROM ({clean_observations@merged_observations})
