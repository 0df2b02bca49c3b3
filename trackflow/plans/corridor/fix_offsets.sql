-- uses: corridor_template
SELECT f.species, individual_id, fix_time, location_lat - lat AS north, location_long - lon AS east
FROM silver_fixes f
JOIN corridor_template c ON c.species = f.species AND c.day_of_year = dayofyear(f.fix_time)
WHERE individual_id IS NOT NULL
