-- uses: corridor_template
-- The recursion walks the anti-diagonals k = i + j. A diagonal is a list whose entry j + 1 is the
-- least cost of reaching cell (k - j, j), or null outside the band.
WITH RECURSIVE
templates AS (
    SELECT species, list(lat ORDER BY day_of_year) AS y, count(*) AS m
    FROM corridor_template
    GROUP BY species
),
pairs AS (
    SELECT row_number() OVER (ORDER BY species, individual_id) AS pair, *
    FROM (
        SELECT species, individual_id, count(*) AS n,
               list(location_lat ORDER BY dayofyear(fix_time), fix_time) AS x
        FROM silver_fixes
        WHERE individual_id IS NOT NULL
        GROUP BY species, individual_id
    )
    JOIN templates USING (species)
    WHERE n >= 10
),
walk (pair, k, older, newer) AS (
    SELECT pair, 1, [0]::DOUBLE[], []::DOUBLE[] FROM pairs
    UNION ALL
    SELECT pair, k + 1, newer, list_transform(range(m + 1), lambda j:
        CASE WHEN j >= 1 AND k + 1 - j BETWEEN 1 AND n
              AND 2 * j - k - 1 > -greatest(0, n - m) - 30
              AND 2 * j - k - 1 < greatest(0, m - n) + 30
        THEN (x[k + 1 - j] - y[j]) ** 2 + least(older[j], newer[j], newer[j + 1]) END)
    FROM walk JOIN pairs USING (pair)
    WHERE k < n + m
)
SELECT species, individual_id, n AS n_fixes, sqrt(newer[m + 1]) AS dtw_distance
FROM walk JOIN pairs USING (pair)
WHERE k = n + m
