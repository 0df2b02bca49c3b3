-- uses: archive_fixes
SELECT * EXCLUDE (landing_date, object_key, record_no), landing_date::VARCHAR AS ingest_date
FROM archive_fixes
