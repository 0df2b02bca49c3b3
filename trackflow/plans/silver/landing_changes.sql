-- uses: typed_raw_fixes
WITH kept AS (
    SELECT * FROM typed_raw_fixes
    QUALIFY fate = 'kept' AND max(day_rank) OVER (PARTITION BY species) > 1
)
SELECT coalesce(o.species, n.species) AS species,
       coalesce(o.individual_id, n.individual_id) AS individual_id,
       coalesce(o.fix_time, n.fix_time) AS fix_time,
       CASE WHEN o.species IS NULL THEN 'added' WHEN n.species IS NULL THEN 'removed'
            ELSE 'moved' END AS change_kind,
       o.location_lat AS old_lat, o.location_long AS old_lon,
       n.location_lat AS new_lat, n.location_long AS new_lon
FROM (SELECT * FROM kept WHERE day_rank = 2) o
FULL JOIN (SELECT * FROM kept WHERE day_rank = 1) n
    ON o.species = n.species AND o.individual_id IS NOT DISTINCT FROM n.individual_id
    AND o.fix_time = n.fix_time
WHERE o.location_lat IS DISTINCT FROM n.location_lat
   OR o.location_long IS DISTINCT FROM n.location_long
