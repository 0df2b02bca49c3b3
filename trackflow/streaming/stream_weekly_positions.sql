-- uses: feed_fixes
SELECT species, individual_id, date_trunc('week', fix_time) AS week_start, count(*) AS fix_count,
       avg(location_lat) AS avg_latitude, avg(location_long) AS avg_longitude,
       min(location_lat) AS min_latitude, max(location_lat) AS max_latitude,
       min(location_long) AS min_longitude, max(location_long) AS max_longitude
FROM feed_fixes
GROUP BY ALL
