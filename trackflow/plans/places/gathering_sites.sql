-- uses: plausible_fixes
WITH RECURSIVE
placed AS (
    SELECT species, [species, individual_id] AS animal,
           [floor(location_lat / 0.25), floor(location_long / 0.25)]::INTEGER[] AS cell
    FROM plausible_fixes
),
busy AS (
    SELECT cell FROM placed
    GROUP BY cell
    HAVING count(DISTINCT animal) >= 3
       AND 200 * count(DISTINCT animal) >= (SELECT count(DISTINCT animal) FROM placed)
),
touching AS (
    SELECT a.cell AS via, b.cell AS onward
    FROM busy a JOIN busy b ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
),
reach (cell, via) AS (
    SELECT cell, cell FROM busy
    UNION
    SELECT cell, onward FROM reach JOIN touching USING (via)
)
SELECT site[1] AS site_row, site[2] AS site_col, count(DISTINCT cell) AS cell_count,
       count(*) AS fix_count, count(DISTINCT animal) AS animal_count,
       count(DISTINCT species) AS species_count
FROM placed JOIN (SELECT cell, min(via) AS site FROM reach GROUP BY cell) USING (cell)
GROUP BY ALL
