WITH arrays AS (
    SELECT *, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]') END
    END AS elements
    FROM bronze_objects
)
SELECT object_key, payload,
       split_part(object_key, '/', 1) AS species,
       strptime(regexp_extract(object_key, '\d{4}/\d\d/\d\d'), '%Y/%m/%d')::DATE AS landing_date,
       CASE WHEN len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
            THEN elements END AS records
FROM arrays
