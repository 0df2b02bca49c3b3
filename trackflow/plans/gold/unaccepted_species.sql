WITH labelled AS (
    SELECT 'silver_fixes' AS table_name, species, individual_id FROM silver_fixes
    UNION ALL
    SELECT 'fix_feed', species, individual_id FROM fix_feed
),
counts AS (
    SELECT table_name, species, count(*) AS row_count, count(DISTINCT individual_id) AS animal_count
    FROM labelled ANTI JOIN species_catalog USING (species)
    GROUP BY ALL
)
SELECT *, (SELECT min(c.species) FROM species_catalog c
           WHERE lower(trim(c.species)) = lower(trim(counts.species))) AS likely_label
FROM counts
