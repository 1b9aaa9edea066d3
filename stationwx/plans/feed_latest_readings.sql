-- The latest message per station, day and element (by arrival, then message key).
WITH m AS ({ingest_reading_feed}),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id, obs_date, element
                                   ORDER BY received_at DESC, msg_id DESC) AS rk FROM m)
SELECT station_id, obs_date, element, value, qflag, msg_id, received_at FROM r WHERE rk = 1
