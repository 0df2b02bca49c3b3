-- uses: usable_feed
SELECT species, individual_id, fix_time, location_lat, location_long, NULL AS ingest_date
FROM usable_feed
WHERE is_current
