-- uses: sightings
WITH nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (ingest_date))) FROM sightings)
    ON COLUMNS(*) INTO NAME column_name VALUE failures
),
checks AS (
    SELECT 'not_null' AS check_name, column_name, failures, failures AS failing_rows FROM nulls
    UNION ALL
    SELECT 'accepted_values', 'species', count(DISTINCT species), count(species)
    FROM sightings ANTI JOIN species_catalog USING (species)
)
SELECT *, failures = 0 AS passed, bool_and(failures = 0) OVER () AS gate_passed FROM checks
