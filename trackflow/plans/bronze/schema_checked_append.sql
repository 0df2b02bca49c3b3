-- uses: parsed_objects, record_fields
WITH shapes AS (
    SELECT object_key, species, list_sort(list(DISTINCT field_name)) AS names
    FROM record_fields
    GROUP BY ALL
),
compared AS (
    SELECT *, first(names) OVER (PARTITION BY species ORDER BY object_key) AS expected FROM shapes
)
SELECT object_key, species,
       CASE WHEN records IS NULL THEN 'unreadable'
            WHEN len(records) = 0 THEN 'empty'
            WHEN names = expected THEN 'appended'
            ELSE 'rejected' END AS status,
       if(names = expected, len(records), 0) AS rows_appended,
       coalesce(list_filter(expected, lambda n: NOT list_contains(names, n)), [])
           AS missing_columns,
       coalesce(list_filter(names, lambda n: NOT list_contains(expected, n)), []) AS extra_columns
FROM parsed_objects
LEFT JOIN compared USING (object_key, species)
