-- uses: landed_records as raw_fixes, clean_fixes as silver_fixes
-- uses: weekly_report, quality_gate, scoring_metrics
WITH scored AS (
    SELECT * FROM scoring_metrics WHERE (SELECT bool_and(passed) FROM quality_gate)
)
SELECT species,
       if(landed.n > 0, 'success', 'failed') AS status,
       coalesce(landed.n, 0) AS raw_records,
       coalesce(cleaned.n, 0) AS clean_records,
       coalesce(reported.n, 0) AS report_rows,
       total_individuals, anomaly_count, anomaly_threshold,
       CASE WHEN NOT (SELECT bool_and(passed) FROM quality_gate) THEN 'blocked'
            WHEN 20 * anomaly_count > total_individuals THEN 'alert'
            WHEN total_individuals IS NOT NULL THEN 'healthy' END AS verdict
FROM species_catalog
LEFT JOIN (SELECT species, count(*) AS n FROM raw_fixes GROUP BY ALL) landed USING (species)
LEFT JOIN (SELECT species, count(*) AS n FROM silver_fixes GROUP BY ALL) cleaned USING (species)
LEFT JOIN (SELECT species, count(*) AS n FROM weekly_report GROUP BY ALL) reported USING (species)
LEFT JOIN scored USING (species)
