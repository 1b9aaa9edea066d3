-- Joined rows with precipitation and both temperatures.
SELECT * FROM ({joined})
WHERE Precipitation IS NOT NULL AND temp_max IS NOT NULL AND temp_min IS NOT NULL
