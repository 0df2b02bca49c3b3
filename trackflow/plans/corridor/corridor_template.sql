SELECT species, dayofyear(fix_time)::INTEGER AS day_of_year,
       median(location_lat) AS lat, median(location_long) AS lon, count(*) AS fix_count
FROM silver_fixes
GROUP BY ALL
