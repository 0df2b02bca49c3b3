-- uses: feed_fixes as silver_fixes, movements
SELECT species, individual_id, fix_time, latitude, longitude, displacement, speed_deg_per_hour
FROM movements
