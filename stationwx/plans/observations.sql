-- The observation table as stored.
SELECT ID, DATE, TMAX, TMIN, EVAP, PRCP, SNOW, SNWD, Latitude, Longitude, Elevation FROM observations
