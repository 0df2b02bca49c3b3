SELECT species, individual_id, count(*) AS fix_count,
       count(DISTINCT fix_time::DATE) AS days_tracked,
       min(fix_time) AS first_fix_time, max(fix_time) AS last_fix_time,
       arg_max(location_lat, fix_time) AS last_lat, arg_max(location_long, fix_time) AS last_lon,
       count(*) >= 10 AS scorable,
       max(fix_time) + INTERVAL 168 HOUR < (SELECT max(fix_time) FROM silver_fixes) AS is_silent,
       EXISTS (SELECT 1 FROM study_rosters r
               WHERE r.species = f.species AND list_contains(r.individuals, f.individual_id))
           AS on_roster
FROM silver_fixes f
WHERE individual_id IS NOT NULL
GROUP BY species, individual_id
