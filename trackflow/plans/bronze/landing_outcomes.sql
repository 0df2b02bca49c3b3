-- uses: fetch_plan, export_headers, ingest_api_sources, ingest_csv_exports
WITH landed AS (
    SELECT species, count(*) AS records
    FROM (SELECT species FROM ingest_api_sources UNION ALL SELECT species FROM ingest_csv_exports)
    GROUP BY ALL
)
SELECT species, source_kind,
       if(records IS NULL, 'failed', 'success') AS status,
       CASE WHEN species IN (SELECT species FROM fetch_plan WHERE species_blocked)
                THEN 'http_error'
            WHEN species IN (SELECT species FROM export_headers WHERE NOT species_is_usable)
                THEN 'missing_column'
            WHEN records IS NULL THEN 'no_data' END AS error_code,
       coalesce(records, 0) AS record_count
FROM species_catalog
LEFT JOIN landed USING (species)
