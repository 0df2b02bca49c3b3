-- uses: parsed_objects, archive_fixes
WITH newest AS (
    SELECT species, landing_date, bool_and(records IS NOT NULL) AS is_readable
    FROM parsed_objects
    GROUP BY species, landing_date
    QUALIFY landing_date = max(landing_date) OVER (PARTITION BY species)
),
written AS (
    SELECT species, fix_time, location_lat, true AS is_new
    FROM archive_fixes JOIN newest USING (species, landing_date)
    WHERE is_readable
),
afterwards AS (
    SELECT * FROM written
    UNION ALL
    SELECT species, fix_time, location_lat, false
    FROM silver_fixes ANTI JOIN written USING (species)
)
SELECT species,
       if(is_readable, 'success', 'failed') AS status,
       CASE WHEN is_readable IS NULL THEN 'no_files' WHEN NOT is_readable THEN 'unreadable' END
           AS error_code,
       landing_date,
       count(*) FILTER (is_new) AS records_written,
       count(fix_time) AS table_rows,
       max(fix_time) AS last_fix_time,
       avg(location_lat) AS mean_latitude
FROM species_catalog
LEFT JOIN newest USING (species)
LEFT JOIN afterwards USING (species)
GROUP BY ALL
