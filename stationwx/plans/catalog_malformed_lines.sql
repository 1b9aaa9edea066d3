-- Catalog lines that are blank or carry a non-numeric coordinate or elevation.
WITH f AS (
  SELECT line,
         regexp_replace(line, '^\s+|\s+$', '', 'g') = '' AS blank,
         [regexp_replace(substring(line, 13, 8), '^\s+|\s+$', '', 'g'),
          regexp_replace(substring(line, 22, 9), '^\s+|\s+$', '', 'g'),
          regexp_replace(substring(line, 32, 6), '^\s+|\s+$', '', 'g')] AS nums
  FROM station_lines)
SELECT line, CASE WHEN blank THEN 'blank' ELSE 'bad_number' END AS reason FROM f
WHERE blank OR len(list_filter(nums, lambda x: x <> '' AND NOT regexp_full_match(
        x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) > 0
