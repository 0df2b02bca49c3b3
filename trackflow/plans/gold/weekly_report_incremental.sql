-- uses: silver_upsert as silver_fixes, weekly_report
SELECT * FROM weekly_report
