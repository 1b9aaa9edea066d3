-- Messages received more than seven days after the end of the day they report.
WITH m AS ({ingest_reading_feed}),
t AS (SELECT *, epoch_us(received_at) - epoch_us(CAST(obs_date + 1 AS TIMESTAMP)) AS late FROM m)
SELECT msg_id, station_id, obs_date, element, received_at,
       CAST(floor(late / 3600000000) AS BIGINT) AS lateness_hours
FROM t WHERE late > 7 * CAST(86400000000 AS BIGINT)
