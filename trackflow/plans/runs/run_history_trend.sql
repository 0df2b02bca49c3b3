WITH finished AS (
    SELECT run_id, experiment, start_time,
           row_number() OVER (PARTITION BY experiment ORDER BY start_time, run_id) AS run_no,
           if(isnan(anomaly_rate), 0, coalesce(anomaly_rate, 0)) AS anomaly_rate
    FROM scoring_runs
    WHERE run_status = 'FINISHED'
)
SELECT *,
       lag(anomaly_rate) OVER runs AS previous_rate,
       avg(anomaly_rate) OVER (runs ROWS 3 PRECEDING) AS trailing_rate,
       run_no - max(if(anomaly_rate > 0.05, 0, run_no)) OVER runs AS alert_streak
FROM finished
WINDOW runs AS (PARTITION BY experiment ORDER BY run_no)
