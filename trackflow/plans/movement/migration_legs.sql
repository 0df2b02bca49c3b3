-- uses: plausible_fixes as silver_fixes, stopovers
WITH legs AS (
    SELECT species, individual_id, lag(departure_date) OVER stays AS left_on,
           arrival_date AS arrived_on,
           lag(centre_lat) OVER stays AS from_lat, lag(centre_lon) OVER stays AS from_lon,
           centre_lat AS to_lat, centre_lon AS to_lon
    FROM stopovers
    WINDOW stays AS (PARTITION BY species, individual_id ORDER BY arrival_date)
),
-- The destination as a unit vector in the origin's own east, north and up.
seen AS (
    SELECT *, radians(from_lat) AS a, radians(to_lat) AS b, radians(to_lon - from_lon) AS turn,
           cos(b) * sin(turn) AS east,
           cos(a) * sin(b) - sin(a) * cos(b) * cos(turn) AS north,
           sin(a) * sin(b) + cos(a) * cos(b) * cos(turn) AS up
    FROM legs
)
SELECT * EXCLUDE (a, b, turn, east, north, up), (arrived_on - left_on)::INTEGER AS travel_days,
       6371 * atan2(sqrt(east * east + north * north), up) AS distance_km,
       distance_km / travel_days AS km_per_day,
       (degrees(atan2(east, north)) + 360) % 360 AS bearing_deg,
       distance_km >= 100 AS is_journey
FROM seen
WHERE left_on IS NOT NULL
