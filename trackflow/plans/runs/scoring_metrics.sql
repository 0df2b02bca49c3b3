-- uses: corridor_anomalies
SELECT 'weekly_corridor' AS experiment, species, 30 AS dtw_window,
       2.0::DOUBLE AS anomaly_threshold_std,
       avg(dtw_distance) AS mean_dtw_distance,
       stddev_pop(dtw_distance) AS std_dtw_distance,
       min(anomaly_threshold) AS anomaly_threshold,
       coalesce(avg(is_anomaly::INTEGER), 0) AS anomaly_rate,
       count(dtw_distance) AS total_individuals,
       count(*) FILTER (is_anomaly) AS anomaly_count
FROM (SELECT DISTINCT species FROM silver_fixes)
LEFT JOIN corridor_anomalies USING (species)
GROUP BY species
