-- uses: plausible_fixes
WITH months AS (
    SELECT species, individual_id, date_trunc('month', fix_time)::DATE AS month_start,
           radians(median(location_lat)) AS lat, radians(median(location_long)) AS lon
    FROM plausible_fixes
    GROUP BY ALL
),
places AS (SELECT *, [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)] AS unit FROM months)
SELECT home.species, home.individual_id, year(home.month_start)::INTEGER AS track_year,
       12742 * asin(list_distance(home.unit, away.unit) / 2) AS migration_km,
       12742 * asin(list_distance(home.unit, back.unit) / 2) AS return_km,
       CASE WHEN migration_km < 100 THEN 'resident'
            WHEN return_km IS NULL THEN 'outbound'
            WHEN return_km <= migration_km / 4 THEN 'migrant'
            ELSE 'disperser' END AS strategy
FROM places home
JOIN places away ON away.species = home.species AND away.individual_id = home.individual_id
                AND away.month_start = home.month_start + INTERVAL 6 MONTH
LEFT JOIN places back ON back.species = home.species AND back.individual_id = home.individual_id
                     AND back.month_start = home.month_start + INTERVAL 1 YEAR
WHERE month(home.month_start) = 1
