WITH zoomed AS (
    SELECT *, unnest([1, 2, 3]) AS zoom_level, unnest([4, 1, 0.25]::DOUBLE[]) AS size
    FROM silver_fixes
    WHERE abs(location_lat) <= 90 AND abs(location_long) <= 180
),
seasonal AS (SELECT *, unnest([0, quarter(fix_time)])::INTEGER AS quarter_no FROM zoomed)
SELECT species, zoom_level, quarter_no,
       floor(location_lat / size)::INTEGER AS cell_row,
       floor(location_long / size)::INTEGER AS cell_col,
       count(*) AS fix_count, count(DISTINCT individual_id) AS animal_count
FROM seasonal
GROUP BY ALL
