WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY species, individual_id ORDER BY fix_time) AS point_no
    FROM silver_fixes
    WHERE individual_id IS NOT NULL
)
SELECT species, individual_id, ((point_no - 1) // 2000 + 1)::INTEGER AS piece_no,
       count(*)::INTEGER AS point_count, min(fix_time) AS start_time, max(fix_time) AS end_time,
       list({'lon': location_long, 'lat': location_lat} ORDER BY fix_time) AS track_path
FROM numbered
GROUP BY ALL
