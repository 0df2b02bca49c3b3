-- uses: movements
-- Means are taken over whole billionths, so that an exact half is recognised as one.
SELECT individual_id, species, date_trunc('week', fix_time) AS week_start, count(*) AS fix_count,
       round(sum(round(latitude * 1e9)) / (1e3 * count(*))) / 1e6 AS avg_latitude,
       round(sum(round(longitude * 1e9)) / (1e3 * count(*))) / 1e6 AS avg_longitude,
       min(round(latitude, 6)) AS min_latitude, max(round(latitude, 6)) AS max_latitude,
       min(round(longitude, 6)) AS min_longitude, max(round(longitude, 6)) AS max_longitude,
       round(sum(round(speed_deg_per_hour * 1e6)) / count(*)) / 1e6 AS avg_speed_deg_per_hour,
       max(speed_deg_per_hour) AS max_speed_deg_per_hour
FROM movements
WHERE speed_deg_per_hour IS NOT NULL
GROUP BY ALL
