-- Distinct messages and stations per UTC arrival day and element.
WITH m AS ({ingest_reading_feed})
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS DATE) AS arrival_day,
       element, count(*) AS messages, count(DISTINCT station_id) AS stations
FROM m GROUP BY 1, 2
