SELECT * REPLACE (
           if(isfinite(ground_speed) AND ground_speed >= 0, ground_speed, NULL) AS ground_speed),
       row_number() OVER (PARTITION BY species, individual_id, fix_time ORDER BY delivery_id DESC)
           = 1 AS is_current
FROM fix_feed
WHERE individual_id IS NOT NULL AND fix_time IS NOT NULL
  AND isfinite(location_lat) AND isfinite(location_long)
