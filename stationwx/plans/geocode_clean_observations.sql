-- Clean observations with the nearest place within 25 km of their coordinates.
WITH c AS ({clean_observations}), n AS ({nearest_place})
SELECT c.*, n.place_id, n.place_name
FROM c LEFT JOIN n ON c.Latitude = n.Latitude AND c.Longitude = n.Longitude
