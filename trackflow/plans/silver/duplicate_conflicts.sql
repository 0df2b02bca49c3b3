-- uses: typed_raw_fixes
WITH offsets AS (
    SELECT *, sqrt((location_lat - first(location_lat) OVER fix) ** 2
                   + (location_long - first(location_long) OVER fix) ** 2) AS offset_deg
    FROM typed_raw_fixes
    WHERE day_rank = 1 AND fate IN ('kept', 'duplicate')
    WINDOW fix AS (PARTITION BY species, individual_id, fix_time ORDER BY landed_at DESC, record_id)
)
SELECT species, individual_id, fix_time,
       count(*) AS record_count,
       count(DISTINCT (location_lat, location_long)) AS position_count,
       min(record_id) FILTER (fate = 'kept') AS kept_record_id,
       max(offset_deg) AS max_offset_deg
FROM offsets
GROUP BY ALL
HAVING position_count > 1
