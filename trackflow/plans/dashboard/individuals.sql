SELECT individual_id, list_sort(list(DISTINCT species)) AS species_labels, count(*) AS fix_count
FROM silver_fixes
WHERE individual_id IS NOT NULL
GROUP BY individual_id
