SELECT species, individual_id, fix_time::DATE AS seen_on,
       median(location_lat) AS lat, median(location_long) AS lon, count(*) AS fix_count
FROM silver_fixes
WHERE individual_id IS NOT NULL
GROUP BY ALL
