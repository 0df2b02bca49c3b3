-- The great-circle distance between two unit vectors is 12742 * asin(chord / 2) kilometres.
SELECT *, [cos(radians(location_lat)) * cos(radians(location_long)),
           cos(radians(location_lat)) * sin(radians(location_long)),
           sin(radians(location_lat))] AS unit
FROM silver_fixes
WHERE individual_id IS NOT NULL AND abs(location_lat) <= 90 AND abs(location_long) <= 180
  AND NOT (location_lat = 0 AND location_long = 0)
