-- uses: usable_feed
SELECT species, individual_id, fix_time, location_lat, location_long, ground_speed, delivery_id,
       received_at
FROM usable_feed
QUALIFY row_number() OVER (
    PARTITION BY species, individual_id ORDER BY fix_time DESC, delivery_id DESC) = 1
