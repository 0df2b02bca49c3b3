-- uses: silver_replace_species
SELECT coalesce(o.species, n.species) AS species,
       coalesce(o.individual_id, n.individual_id) AS individual_id,
       count(o.species) AS rows_before,
       count(n.species) AS rows_after,
       count(*) FILTER (o.species IS NULL) AS added,
       count(*) FILTER (n.species IS NULL) AS removed,
       count(*) FILTER (o.species = n.species AND (
           o.location_lat <> n.location_lat OR o.location_long <> n.location_long
           OR o.ground_speed IS DISTINCT FROM n.ground_speed)) AS changed
FROM silver_fixes o
FULL JOIN silver_replace_species n
    ON o.species = n.species AND o.individual_id IS NOT DISTINCT FROM n.individual_id
    AND o.fix_time = n.fix_time
GROUP BY ALL
