-- uses: track_steps
SELECT species, individual_id, step_start AS gap_start, fix_time AS gap_end,
       step_micros / 3.6e9 AS gap_hours,
       median(step_micros) OVER animal / 3.6e9 AS usual_hours,
       step_degrees AS displacement
FROM track_steps
WHERE individual_id IS NOT NULL
WINDOW animal AS (PARTITION BY species, individual_id)
QUALIFY gap_hours > 24 AND step_micros > 3.5 * median(step_micros) OVER animal
