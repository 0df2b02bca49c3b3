-- uses: dtw_scores
SELECT species, individual_id, dtw_distance,
       avg(dtw_distance) OVER kind + 2 * stddev_pop(dtw_distance) OVER kind AS anomaly_threshold,
       (dtw_distance - avg(dtw_distance) OVER kind) / nullif(stddev_pop(dtw_distance) OVER kind, 0)
           AS z_score,
       count(*) OVER kind > 5 AND dtw_distance > anomaly_threshold AS is_anomaly,
       row_number() OVER (kind ORDER BY dtw_distance DESC, individual_id) AS distance_rank
FROM dtw_scores
WINDOW kind AS (PARTITION BY species)
