-- Observations with the feed's daily readings upserted by station and day.
WITH s AS ({feed_to_daily_wide})
SELECT coalesce(o.ID, s.ID) AS ID, coalesce(o.DATE, s.DATE) AS DATE,
       coalesce(s.TMAX, o.TMAX) AS TMAX, coalesce(s.TMIN, o.TMIN) AS TMIN,
       coalesce(s.EVAP, o.EVAP) AS EVAP, coalesce(s.PRCP, o.PRCP) AS PRCP,
       coalesce(s.SNOW, o.SNOW) AS SNOW, coalesce(s.SNWD, o.SNWD) AS SNWD,
       o.Latitude, o.Longitude, o.Elevation
FROM observations o FULL OUTER JOIN s ON o.ID = s.ID AND o.DATE = s.DATE
