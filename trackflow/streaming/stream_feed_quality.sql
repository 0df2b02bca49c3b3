SELECT species, received_at::DATE AS received_date,
       count(DISTINCT delivery_id) AS deliveries,
       count(*) - deliveries AS redeliveries,
       count(DISTINCT delivery_id) FILTER (individual_id IS NULL) AS null_ids,
       count(DISTINCT delivery_id) FILTER (fix_time IS NULL) AS null_times,
       count(DISTINCT delivery_id)
           FILTER ((isfinite(location_lat) AND isfinite(location_long)) IS NOT TRUE) AS no_position,
       count(DISTINCT delivery_id) FILTER (received_at > fix_time + INTERVAL 168 HOUR)
           AS late_fixes,
       species IN (SELECT species FROM species_catalog) AS species_accepted,
       species IN (SELECT species FROM species_catalog)
           AND null_ids + null_times + no_position = 0 AS passed
FROM fix_feed
GROUP BY species, received_date
