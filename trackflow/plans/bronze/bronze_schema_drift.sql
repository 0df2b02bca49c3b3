-- uses: parsed_objects, record_fields
WITH days AS (
    SELECT species, landing_date, sum(len(records)) AS total,
           lag(landing_date) OVER (PARTITION BY species ORDER BY landing_date) AS previous_day
    FROM parsed_objects
    WHERE len(records) > 0
    GROUP BY species, landing_date
),
counts AS (
    SELECT species, landing_date, field_name,
           count(DISTINCT object_key) AS object_count,
           count(*) AS present_records,
           count(*) FILTER (is_null) AS null_records
    FROM record_fields
    GROUP BY ALL
)
SELECT c.*,
       (d.total - c.present_records)::BIGINT AS absent_records,
       d.previous_day IS NOT NULL AND earlier.field_name IS NULL AS is_new
FROM counts c
JOIN days d ON d.species = c.species AND d.landing_date = c.landing_date
LEFT JOIN counts earlier
    ON earlier.species = c.species AND earlier.field_name = c.field_name
    AND earlier.landing_date = d.previous_day
