-- uses: parsed_objects
WITH elements AS (
    SELECT object_key, species, landing_date, unnest(records) AS record FROM parsed_objects
),
names AS (SELECT *, unnest(json_keys(record)) AS field_name FROM elements)
SELECT * EXCLUDE (record), (record ->> field_name) IS NULL AS is_null FROM names
