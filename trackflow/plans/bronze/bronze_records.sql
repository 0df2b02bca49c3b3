-- uses: parsed_objects
WITH elements AS (
    SELECT object_key, generate_subscripts(records, 1) AS record_no, species, landing_date,
           unnest(records) AS record
    FROM parsed_objects
),
typed AS (
    SELECT * EXCLUDE (record),
           record ->> 'individual_local_identifier' AS individual_local_identifier,
           record ->> 'timestamp' AS time_text,
           try_cast(trim(record ->> 'location_lat') AS DOUBLE) AS location_lat,
           try_cast(trim(record ->> 'location_long') AS DOUBLE) AS location_long,
           try_cast(trim(record ->> 'ground_speed') AS DOUBLE) AS ground_speed,
           record ->> 'taxon' AS taxon
    FROM elements
)
SELECT * REPLACE (if(isfinite(location_lat), location_lat, NULL) AS location_lat,
                  if(isfinite(location_long), location_long, NULL) AS location_long,
                  if(isfinite(ground_speed), ground_speed, NULL) AS ground_speed)
FROM typed
