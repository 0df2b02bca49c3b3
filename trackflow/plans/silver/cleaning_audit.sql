-- uses: typed_raw_fixes
SELECT species, landing_date,
       count(*) AS raw_records,
       count(*) FILTER (fate = 'bad_time') AS bad_time,
       count(*) FILTER (fate = 'no_position') AS no_position,
       count(*) FILTER (fate = 'duplicate') AS duplicates,
       count(*) FILTER (fate = 'kept') AS kept,
       count(speed_text) FILTER (fate = 'kept' AND ground_speed IS NULL) AS speeds_nulled,
       count(*) FILTER (fate = 'kept' AND individual_id IS NULL) AS null_ids
FROM typed_raw_fixes
GROUP BY ALL
