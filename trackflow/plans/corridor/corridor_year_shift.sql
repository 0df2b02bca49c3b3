WITH animals AS (
    SELECT species, individual_id, date_trunc('month', fix_time)::DATE AS month_start,
           median(location_lat) AS lat
    FROM silver_fixes
    WHERE individual_id IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT species, month_start, count(*) AS animal_count, quantile_cont(lat, 0.1) AS lat_p10,
           median(lat) AS lat_median, quantile_cont(lat, 0.9) AS lat_p90
    FROM animals
    GROUP BY ALL
)
SELECT m.*, m.lat_median - earlier.lat_median AS shift_deg
FROM months m
LEFT JOIN months earlier
    ON earlier.species = m.species AND earlier.month_start + INTERVAL 12 MONTH = m.month_start
