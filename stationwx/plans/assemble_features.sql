-- Clean rows with a complete feature list [Latitude, Longitude, Elevation].
SELECT *, [Latitude, Longitude, CAST(Elevation AS DOUBLE)] AS features
FROM ({clean_observations})
WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL AND Elevation IS NOT NULL
  AND NOT isnan(Latitude) AND NOT isnan(Longitude)
