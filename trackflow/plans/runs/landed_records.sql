-- uses: ingest_api_sources, ingest_csv_exports
SELECT *,
       row_number() OVER (ORDER BY study_id, record_no, export_id, line_no) AS record_id,
       TIMESTAMP '2025-04-06' AS landed_at
FROM (SELECT * FROM ingest_api_sources UNION ALL BY NAME SELECT * FROM ingest_csv_exports)
