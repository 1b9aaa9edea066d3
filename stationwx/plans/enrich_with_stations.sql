-- Every observation with each catalog line of its station key, or NULLs.
SELECT o.ID, o.DATE, o.TMAX, o.TMIN, o.EVAP, o.PRCP, o.SNOW, o.SNWD,
       o.Latitude, o.Longitude, o.Elevation, c.station_id,
       c.latitude AS station_latitude, c.longitude AS station_longitude,
       c.elevation AS station_elevation, c.state, c.name AS Location,
       c.gsn_flag, c.hcn_crn_flag, c.wmo_id
FROM observations o LEFT JOIN ({catalog}) c ON o.ID = c.station_id
