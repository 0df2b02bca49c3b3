-- uses: parsed_objects
WITH newest AS (
    SELECT species, object_key, landing_date,
           strptime(regexp_extract(object_key, '\d{4}/\d\d/\d\d/raw_\d{6}'), '%Y/%m/%d/raw_%H%M%S')
               AS landed_at,
           try_cast(regexp_extract(object_key, 'raw_\d{6}_(\d+)', 1) AS BIGINT) AS chunk_no,
           row_number() OVER (PARTITION BY species ORDER BY object_key DESC) AS read_order,
           strlen(payload) AS payload_bytes
    FROM parsed_objects
    QUALIFY landing_date = max(landing_date) OVER (PARTITION BY species)
)
SELECT * EXCLUDE (source_kind) FROM species_catalog LEFT JOIN newest USING (species)
