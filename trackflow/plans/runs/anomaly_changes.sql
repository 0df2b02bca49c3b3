-- uses: corridor_anomalies as earlier, silver_upsert as silver_fixes, corridor_anomalies as later
SELECT species, individual_id,
       earlier.dtw_distance AS distance_before, earlier.anomaly_threshold AS threshold_before,
       later.dtw_distance AS distance_after, later.anomaly_threshold AS threshold_after,
       CASE WHEN later.is_anomaly IS NULL THEN 'unscored'
            WHEN NOT later.is_anomaly THEN 'cleared'
            WHEN earlier.is_anomaly THEN 'persisting'
            ELSE 'new' END AS change_kind,
       coalesce(change_kind = 'new' AND distance_before > threshold_after
                OR change_kind = 'cleared' AND distance_before <= threshold_after, false)
           AS is_threshold_effect
FROM earlier FULL JOIN later USING (species, individual_id)
WHERE earlier.is_anomaly OR later.is_anomaly
