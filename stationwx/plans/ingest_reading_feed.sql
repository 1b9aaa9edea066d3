-- One row per message with a known element code, the code trimmed and upper-cased.
SELECT DISTINCT msg_id, station_id, obs_date,
       upper(regexp_replace(element, '^\s+|\s+$', '', 'g')) AS element, value, qflag, received_at
FROM reading_feed
WHERE upper(regexp_replace(element, '^\s+|\s+$', '', 'g')) IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD', 'EVAP')
