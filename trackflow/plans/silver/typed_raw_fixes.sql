WITH typed AS (
    SELECT record_id, species, landed_at, landed_at::DATE AS landing_date,
           dense_rank() OVER (PARTITION BY species ORDER BY landed_at::DATE DESC) AS day_rank,
           individual_local_identifier AS individual_id,
           CASE WHEN regexp_full_match(
               time_text,
               '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
           ) THEN try_cast(time_text AS TIMESTAMPTZ) END AS fix_time,
           location_lat, location_long, taxon,
           ground_speed AS speed_text,
           try_cast(trim(ground_speed) AS DOUBLE) AS speed,
           coalesce(isfinite(location_lat) AND isfinite(location_long), false) AS has_position
    FROM raw_fixes
)
SELECT *,
       if(isfinite(speed) AND speed >= 0, speed, NULL) AS ground_speed,
       CASE WHEN fix_time IS NULL THEN 'bad_time'
            WHEN NOT has_position THEN 'no_position'
            WHEN row_number() OVER (
                PARTITION BY species, landing_date, individual_id, fix_time, has_position
                ORDER BY landed_at DESC, record_id
            ) > 1 THEN 'duplicate'
            ELSE 'kept' END AS fate
FROM typed
