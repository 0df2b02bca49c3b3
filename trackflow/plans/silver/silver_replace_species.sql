-- uses: clean_fixes
SELECT * FROM clean_fixes
UNION ALL BY NAME
SELECT * FROM silver_fixes WHERE species NOT IN (SELECT species FROM clean_fixes)
