-- uses: corridor_anomalies
WITH ranges AS (
    SELECT species, list(dtw_distance) AS distances, min(anomaly_threshold) AS anomaly_threshold,
           if(min(dtw_distance) = max(dtw_distance), 0.5, 0) AS padding,
           min(dtw_distance) - padding AS low,
           (max(dtw_distance) + padding - low) / 20 AS width
    FROM corridor_anomalies
    GROUP BY species
),
bins AS (
    SELECT *, low + (bin_no - 1) * width AS bin_low, low + bin_no * width AS bin_high
    FROM (SELECT *, unnest(range(1, 21))::INTEGER AS bin_no FROM ranges)
)
SELECT species, bin_no, bin_low, bin_high,
       len(list_filter(distances, lambda d:
           if(padding > 0, bin_no = 11, d >= bin_low AND (d < bin_high OR bin_no = 20))
       )) AS animal_count,
       anomaly_threshold
FROM bins
