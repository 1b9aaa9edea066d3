-- One row per station key: the line with the most filled fields, ties to the
-- known elevations (-999.9 means unknown), then to the smallest fields in column order with NULL first, plus the key's line count.
SELECT station_id, latitude, longitude, elevation, state, name, gsn_flag,
       hcn_crn_flag, wmo_id, lines
FROM (
  SELECT *,
         count(*) OVER (PARTITION BY station_id) AS lines,
         row_number() OVER (
           PARTITION BY station_id
           ORDER BY (CAST(latitude IS NOT NULL AS INT) + CAST(longitude IS NOT NULL AS INT)
                     + CAST(coalesce(elevation <> -999.9, false) AS INT) + CAST(state IS NOT NULL AS INT)
                     + CAST(name IS NOT NULL AS INT) + CAST(gsn_flag IS NOT NULL AS INT)
                     + CAST(hcn_crn_flag IS NOT NULL AS INT) + CAST(wmo_id IS NOT NULL AS INT)) DESC,
                    coalesce(elevation = -999.9, false) ASC,
                    latitude ASC NULLS FIRST, longitude ASC NULLS FIRST,
                    elevation ASC NULLS FIRST, state ASC NULLS FIRST, name ASC NULLS FIRST,
                    gsn_flag ASC NULLS FIRST, hcn_crn_flag ASC NULLS FIRST,
                    wmo_id ASC NULLS FIRST
         ) AS pick
  FROM ({catalog})
  WHERE station_id IS NOT NULL
)
WHERE pick = 1
