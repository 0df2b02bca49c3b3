-- uses: individuals, default_selection, track_paths, density_grid
SELECT 'summary' AS dataset, 1::BIGINT AS row_count
UNION ALL SELECT 'individuals', count(*) FROM individuals
UNION ALL SELECT 'opening_view', count(*) FROM default_selection
UNION ALL SELECT 'paths', count(*) FROM track_paths
UNION ALL SELECT 'density', count(*) FROM density_grid
UNION ALL SELECT 'extract', coalesce(sum(drawn), 0)::BIGINT
          FROM (SELECT least(count(*), 200000) AS drawn FROM silver_fixes GROUP BY species)
