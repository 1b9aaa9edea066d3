-- Observations left-joined to the catalog, temperatures in degrees; nine columns.
SELECT o.ID, o.DATE, o.TMAX / 10 AS temp_max, o.TMIN / 10 AS temp_min,
       o.PRCP AS Precipitation, o.Latitude, o.Longitude, o.Elevation, c.name AS Location
FROM {observation_table} o LEFT JOIN ({catalog}) c ON o.ID = c.station_id
