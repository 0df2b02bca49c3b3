SELECT individual_id, fix_time, location_long AS longitude, location_lat AS latitude, species,
       ingest_date
FROM silver_fixes
WHERE NOT isnan(location_lat) AND NOT isnan(location_long)
