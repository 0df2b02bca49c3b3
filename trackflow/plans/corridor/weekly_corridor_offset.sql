-- uses: fix_offsets
SELECT species, individual_id, date_trunc('week', fix_time) AS week_start, count(*) AS fix_count,
       avg(sqrt(north ** 2 + east ** 2)) AS mean_offset_deg,
       max(sqrt(north ** 2 + east ** 2)) AS max_offset_deg,
       count(*) FILTER (north > 5) AS fixes_north,
       count(*) FILTER (north < -5) AS fixes_south
FROM fix_offsets
GROUP BY ALL
