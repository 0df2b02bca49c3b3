-- uses: plausible_fixes
WITH legs AS (
    SELECT species, individual_id,
           epoch_us(fix_time) AS t0, location_lat AS lat0, location_long AS lon0,
           lead(epoch_us(fix_time)) OVER track AS t1,
           lead(location_lat) OVER track - location_lat AS north,
           lead(location_long) OVER track - location_long AS east
    FROM plausible_fixes
    WINDOW track AS (PARTITION BY species, individual_id ORDER BY fix_time)
),
ticks AS (
    SELECT *, (tick - t0) / (t1 - t0) AS share
    FROM (SELECT *, unnest(range(t0 - t0 % 21600000000, t1, 21600000000)) AS tick
          FROM legs WHERE t1 - t0 <= 50 * 3.6e9)
    WHERE tick > t0
)
SELECT species, individual_id, make_timestamp(tick) AS grid_time, lat0 + north * share AS lat,
       if(abs(east) > 180,
          (lon0 + (east - 360 * sign(east)) * share + 540) % 360 - 180,
          lon0 + east * share) AS lon,
       false AS is_observed
FROM ticks
UNION ALL
SELECT species, individual_id, make_timestamp(t0), lat0, lon0, true
FROM legs
WHERE make_timestamp(t0) = time_bucket(INTERVAL 6 HOUR, make_timestamp(t0))
