-- Every distinct coordinate pair of the observations.
SELECT DISTINCT Latitude, Longitude FROM observations
