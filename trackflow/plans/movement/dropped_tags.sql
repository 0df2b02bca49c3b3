-- uses: plausible_fixes as silver_fixes, daily_positions
WITH rests AS (
    SELECT species, individual_id, list_median(max_by(lat, seen_on, 5)) AS rest_lat,
           list_median(max_by(lon, seen_on, 5)) AS rest_lon
    FROM daily_positions
    GROUP BY ALL
),
days AS (
    SELECT *, sin(radians(lat - rest_lat) / 2) ^ 2
              + cos(radians(lat)) * cos(radians(rest_lat)) * sin(radians(lon - rest_lon) / 2) ^ 2
              > sin(0.25 / 12742) ^ 2 AS is_away
    FROM daily_positions JOIN rests USING (species, individual_id)
),
moves AS (
    SELECT species, individual_id, seen_on
    FROM days
    QUALIFY is_away AND lag(is_away) OVER (PARTITION BY species, individual_id ORDER BY seen_on)
),
last_moves AS (SELECT species, individual_id, max(seen_on) AS moved_on FROM moves GROUP BY ALL)
SELECT species, individual_id, rest_lat, rest_lon, min(seen_on) AS still_since,
       max(seen_on) AS last_seen, (max(seen_on) - min(seen_on) + 1)::INTEGER AS still_days,
       count(*) AS days_seen, sum(fix_count)::BIGINT AS fix_count
FROM days LEFT JOIN last_moves USING (species, individual_id)
WHERE NOT is_away AND (moved_on IS NULL OR seen_on > moved_on)
GROUP BY species, individual_id, rest_lat, rest_lon
HAVING still_days >= 14 AND days_seen >= 5
