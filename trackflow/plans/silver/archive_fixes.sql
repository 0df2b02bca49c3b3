-- uses: bronze_records
SELECT species, individual_local_identifier AS individual_id,
       CASE WHEN regexp_full_match(
           time_text,
           '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
       ) THEN try_cast(time_text AS TIMESTAMPTZ) END AS fix_time,
       location_lat, location_long, if(ground_speed >= 0, ground_speed, NULL) AS ground_speed,
       taxon, landing_date, object_key, record_no
FROM bronze_records
WHERE fix_time IS NOT NULL AND location_lat IS NOT NULL AND location_long IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY species, individual_id, fix_time ORDER BY object_key DESC, record_no) = 1
