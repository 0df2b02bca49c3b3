-- uses: daily_positions
WITH linked AS (
    SELECT *, lag([lat, lon]) OVER days AS earlier, lead([lat, lon]) OVER days AS later,
           seen_on - lag(seen_on) OVER days AS gap
    FROM daily_positions
    WINDOW days AS (PARTITION BY species, individual_id ORDER BY seen_on)
),
numbered AS (
    SELECT *, sum(if(gap <= 3 AND list_distance(earlier, [lat, lon]) < 0.5, 0, 1))
                  OVER (PARTITION BY species, individual_id ORDER BY seen_on) AS stay
    FROM linked
),
stays AS (
    SELECT species, individual_id, min(seen_on) AS arrival_date, max(seen_on) AS departure_date,
           (max(seen_on) - min(seen_on) + 1)::INTEGER AS stay_days,
           avg(lat) AS centre_lat, avg(lon) AS centre_lon,
           first(earlier ORDER BY seen_on) AS origin, last(later ORDER BY seen_on) AS destination
    FROM numbered
    GROUP BY species, individual_id, stay
)
SELECT * EXCLUDE (origin, destination),
       coalesce(stay_days <= 21
                AND list_distance(origin, [centre_lat, centre_lon]) >= 2
                AND list_distance(destination, [centre_lat, centre_lon]) >= 2, false) AS is_stopover
FROM stays
WHERE stay_days >= 3
