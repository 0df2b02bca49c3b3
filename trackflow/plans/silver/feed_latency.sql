-- uses: usable_feed
WITH fixes AS (
    SELECT species, (epoch_us(min(received_at)) - epoch_us(fix_time)) / 3.6e9 AS waited,
           count(DISTINCT (location_lat, location_long)) AS positions
    FROM usable_feed
    GROUP BY species, individual_id, fix_time
)
SELECT species, count(*) AS fix_count, quantile_cont(waited, 0.5) AS hours_p50,
       quantile_cont(waited, 0.9) AS hours_p90, quantile_cont(waited, 0.99) AS hours_p99,
       max(waited) AS hours_max, count(*) FILTER (waited > 168) AS over_a_week_late,
       count(*) FILTER (positions > 1) AS corrected
FROM fixes
GROUP BY species
