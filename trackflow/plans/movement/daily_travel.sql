-- uses: plausible_fixes
WITH steps AS (
    SELECT *, fix_time::DATE AS travel_date,
           coalesce(12742 * asin(list_distance(unit, lag(unit) OVER track) / 2), 0) AS step_km,
           12742 * asin(list_distance(unit, first(unit) OVER track) / 2) AS away_km
    FROM plausible_fixes
    WINDOW track AS (PARTITION BY species, individual_id ORDER BY fix_time)
)
SELECT species, individual_id, travel_date, count(*) AS fix_count, sum(step_km) AS distance_km,
       sum(sum(step_km)) OVER (PARTITION BY species, individual_id ORDER BY travel_date)
           AS total_km,
       arg_max(away_km, fix_time) AS from_start_km
FROM steps
GROUP BY species, individual_id, travel_date
