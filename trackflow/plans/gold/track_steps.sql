SELECT *,
       lag(fix_time) OVER track AS step_start,
       epoch_us(fix_time) - epoch_us(lag(fix_time) OVER track) AS step_micros,
       sqrt((location_lat - lag(location_lat) OVER track) ** 2
            + (location_long - lag(location_long) OVER track) ** 2) AS step_degrees
FROM silver_fixes
WINDOW track AS (PARTITION BY species, individual_id ORDER BY fix_time)
