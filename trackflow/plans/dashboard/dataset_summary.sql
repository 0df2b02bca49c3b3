SELECT count(*) AS total_fixes,
       format('{:,}', count(*)) AS total_fixes_label,
       count(DISTINCT individual_id) AS individual_count,
       count(DISTINCT (species, individual_id)) FILTER (individual_id IS NOT NULL) AS animal_count,
       count(DISTINCT species) AS species_count,
       strftime(min(fix_time), '%Y-%m') AS first_month,
       strftime(max(fix_time), '%Y-%m') AS last_month
FROM silver_fixes
