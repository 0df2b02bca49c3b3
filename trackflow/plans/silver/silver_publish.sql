-- uses: silver_replace_species
WITH editions AS (
    SELECT 1 AS edition_no, * FROM silver_fixes
    UNION ALL BY NAME
    SELECT 2 AS edition_no, * FROM silver_replace_species
),
animals AS (
    SELECT edition_no, species, individual_id,
           count(*) AS fix_count, count(ground_speed) AS speed_count, count(taxon) AS taxon_count,
           min(fix_time) AS first_fix_time, max(fix_time) AS last_fix_time,
           avg(location_lat) AS mean_lat, avg(location_long) AS mean_lon,
           max(ingest_date) AS ingest_date
    FROM editions
    GROUP BY ALL
)
SELECT unnest(['parquet', 'orc']) AS table_format, * FROM animals
