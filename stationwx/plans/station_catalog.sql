-- The parsed station catalog: one row per fixed-width line, fields cut by
-- zero-based offsets, edge whitespace stripped, empty fields NULL, and the
-- coordinates and elevation NULL unless they are plain decimal numbers.
SELECT
  nullif(regexp_replace(substring(line, 1, 11), '^\s+|\s+$', '', 'g'), '') AS station_id,
  CASE WHEN regexp_full_match(regexp_replace(substring(line, 13, 8), '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(regexp_replace(substring(line, 13, 8), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude,
  CASE WHEN regexp_full_match(regexp_replace(substring(line, 22, 9), '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(regexp_replace(substring(line, 22, 9), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude,
  CASE WHEN regexp_full_match(regexp_replace(substring(line, 32, 6), '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(regexp_replace(substring(line, 32, 6), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS elevation,
  nullif(regexp_replace(substring(line, 39, 2), '^\s+|\s+$', '', 'g'), '') AS state,
  nullif(regexp_replace(substring(line, 42, 30), '^\s+|\s+$', '', 'g'), '') AS name,
  nullif(regexp_replace(substring(line, 73, 3), '^\s+|\s+$', '', 'g'), '') AS gsn_flag,
  nullif(regexp_replace(substring(line, 77, 3), '^\s+|\s+$', '', 'g'), '') AS hcn_crn_flag,
  nullif(regexp_replace(substring(line, 81, 5), '^\s+|\s+$', '', 'g'), '') AS wmo_id
FROM station_lines
