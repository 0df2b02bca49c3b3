WITH ranked AS (
    SELECT species, individual_id, fix_time, location_lat AS lat, location_long AS lon,
           dense_rank() OVER (ORDER BY individual_id)::INTEGER AS selection_no
    FROM silver_fixes
    WHERE individual_id IS NOT NULL
)
SELECT *, row_number() OVER (ORDER BY fix_time, individual_id, species) AS point_no
FROM ranked
WHERE selection_no <= 3
