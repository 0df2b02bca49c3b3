-- uses: plausible_fixes
WITH neighbours AS (
    SELECT *, lag(unit) OVER track AS earlier, lead(unit) OVER track AS later
    FROM plausible_fixes
    WINDOW track AS (PARTITION BY species, individual_id ORDER BY fix_time)
)
SELECT species, individual_id, fix_time, location_lat, location_long, 'spike' AS reason,
       12742 * asin(least(list_distance(unit, earlier), list_distance(unit, later)) / 2) AS jump_km
FROM neighbours
WHERE jump_km > 100 AND 12742 * asin(list_distance(earlier, later) / 2) < jump_km / 5
UNION ALL
SELECT species, individual_id, fix_time, location_lat, location_long,
       if(location_lat = 0 AND location_long = 0, 'zero_position', 'out_of_range'), NULL
FROM silver_fixes ANTI JOIN plausible_fixes USING (species, individual_id, fix_time)
WHERE individual_id IS NOT NULL
