-- Brute force: every distinct complete coordinate against every place; the nearest
-- within 25 km on a sphere of radius 6371.0088 km, ties to the smaller place_id.
WITH p AS (SELECT DISTINCT Latitude, Longitude FROM observations
           WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL),
d AS (SELECT p.Latitude, p.Longitude, pl.place_id, pl.name AS place_name,
             2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
               pow(sin((radians(pl.latitude) - radians(p.Latitude)) / 2), 2)
               + cos(radians(p.Latitude)) * cos(radians(pl.latitude))
                 * pow(sin((radians(pl.longitude) - radians(p.Longitude)) / 2), 2))))) AS distance_km
      FROM p, places pl),
r AS (SELECT *, row_number() OVER (PARTITION BY Latitude, Longitude
                                   ORDER BY distance_km, place_id) AS rk
      FROM d WHERE distance_km <= 25.0)
SELECT p.Latitude, p.Longitude, r.place_id, r.place_name, r.distance_km
FROM p LEFT JOIN r ON p.Latitude = r.Latitude AND p.Longitude = r.Longitude AND r.rk = 1
