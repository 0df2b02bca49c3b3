-- uses: sightings, movements, weekly_report, quality_gate
WITH models AS (
    SELECT 'sightings' AS model_name, species, individual_id, 1 AS fixes FROM sightings
    UNION ALL
    SELECT 'movements', species, individual_id, 1 FROM movements
    UNION ALL
    SELECT 'weekly_report', species, individual_id, fix_count FROM weekly_report
)
SELECT model_name, species, count(*) AS row_count, count(DISTINCT individual_id) AS animal_count,
       sum(fixes)::BIGINT AS fixes_covered,
       (SELECT bool_and(passed) FROM quality_gate) AS checks_passed
FROM models
GROUP BY model_name, species
