WITH latest AS (
    SELECT experiment, run_id, start_time,
           if(isnan(anomaly_rate), 0, coalesce(anomaly_rate, 0)) AS anomaly_rate,
           coalesce(anomaly_count, 0) AS anomaly_count
    FROM scoring_runs
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id DESC) = 1
)
SELECT *, if(anomaly_rate > 0.05, 'alert', 'healthy') AS verdict FROM latest
