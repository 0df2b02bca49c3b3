-- uses: fix_offsets
WITH sides AS (
    SELECT *, CASE WHEN north > 5 THEN 'north' WHEN north < -5 THEN 'south' END AS side
    FROM fix_offsets
),
runs AS (
    SELECT *,
           row_number() OVER track
               - row_number() OVER (PARTITION BY species, individual_id, side ORDER BY fix_time)
               AS run,
           lead(fix_time) OVER track IS NULL AS is_last
    FROM sides
    WINDOW track AS (PARTITION BY species, individual_id ORDER BY fix_time)
)
SELECT species, individual_id, min(fix_time) AS start_time, max(fix_time) AS end_time, side,
       count(*) AS fix_count, max(abs(north)) AS peak_offset_deg, bool_or(is_last) AS is_open
FROM runs
WHERE side IS NOT NULL
GROUP BY species, individual_id, side, run
HAVING end_time >= start_time + INTERVAL 48 HOUR
