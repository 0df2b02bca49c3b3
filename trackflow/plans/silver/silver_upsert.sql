-- uses: usable_feed
WITH changes AS (
    SELECT species, individual_id, fix_time, f.location_lat, f.location_long, f.ground_speed,
           s.taxon, '2025-04-06' AS ingest_date,
           if(s.location_lat IS NULL, 'inserted', 'updated') AS merge_action
    FROM usable_feed f
    LEFT JOIN silver_fixes s USING (species, individual_id, fix_time)
    WHERE f.is_current AND (f.location_lat IS DISTINCT FROM s.location_lat
                            OR f.location_long IS DISTINCT FROM s.location_long
                            OR f.ground_speed IS DISTINCT FROM s.ground_speed)
)
SELECT * FROM changes
UNION ALL BY NAME
SELECT *, 'kept' AS merge_action
FROM silver_fixes ANTI JOIN changes USING (species, individual_id, fix_time)
