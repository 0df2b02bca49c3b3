-- uses: typed_raw_fixes
SELECT species, individual_id, fix_time, location_lat, location_long, ground_speed, taxon,
       '2025-03-17' AS ingest_date
FROM typed_raw_fixes
WHERE day_rank = 1 AND fate = 'kept'
