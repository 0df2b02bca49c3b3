-- uses: corridor_template, daily_positions
WITH sides AS (
    SELECT *, if(lat >= midline_lat, 'north', 'south') AS direction
    FROM daily_positions
    JOIN (SELECT species, (min(lat) + max(lat)) / 2 AS midline_lat
          FROM corridor_template GROUP BY ALL) USING (species)
),
changes AS (
    SELECT * FROM sides
    WINDOW days AS (PARTITION BY species, individual_id ORDER BY seen_on)
    QUALIFY direction <> lag(direction) OVER days AND seen_on - lag(seen_on) OVER days <= 7
),
crossings AS (
    SELECT species, individual_id, year(seen_on)::INTEGER AS track_year, direction,
           min(seen_on) AS crossing_date, midline_lat
    FROM changes
    GROUP BY ALL
)
SELECT *, dayofyear(crossing_date) - median(dayofyear(crossing_date))
              OVER (PARTITION BY species, track_year, direction) AS days_late
FROM crossings
