WITH tracks AS (
    SELECT species, dayofyear(fix_time)::INTEGER AS day_of_year, individual_id, count(*) AS n
    FROM silver_fixes
    GROUP BY ALL
)
SELECT species, day_of_year, sum(n)::BIGINT AS fix_count, count(*) AS track_count,
       sum(n) * sum(n) / sum(n * n) AS effective_tracks,
       first(individual_id ORDER BY n DESC, individual_id NULLS FIRST) AS densest_id,
       max(n) / sum(n) AS densest_share, 2 * max(n) > sum(n) AS is_dominated
FROM tracks
GROUP BY species, day_of_year
