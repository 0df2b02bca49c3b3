-- uses: feed_fixes as silver_fixes, track_steps
WITH numbered AS (
    SELECT *, sum(if(step_micros <= 30 * 3.6e9, 0, 1))
                  OVER (PARTITION BY species, individual_id ORDER BY fix_time) AS session_no
    FROM track_steps
)
SELECT species, individual_id, min(fix_time) AS session_start, max(fix_time) AS session_end,
       count(*) AS fix_count
FROM numbered
GROUP BY species, individual_id, session_no
