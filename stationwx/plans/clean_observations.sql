-- Clean observations: outlier-free joined rows with precipitation, elevation
-- rounded half away from zero.
SELECT ID, DATE, temp_max, temp_min, Precipitation, Latitude, Longitude,
       CAST(round(Elevation) AS BIGINT) AS Elevation, Location
FROM ({remove_outliers})
WHERE Precipitation IS NOT NULL
