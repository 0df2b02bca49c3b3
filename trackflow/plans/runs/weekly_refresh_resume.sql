-- uses: weekly_refresh
WITH totals AS (
    SELECT [sum(raw_records), sum(clean_records), sum(report_rows), 6,
            sum(total_individuals), count(total_individuals)] AS outputs,
           if(bool_or(verdict = 'blocked'), NULL, 2) AS scored_in
    FROM weekly_refresh
)
SELECT unnest(range(1, 7))::INTEGER AS stage_no,
       unnest(['ingest', 'clean', 'model', 'check', 'score', 'alert']) AS stage_name,
       unnest(list_transform(outputs, lambda n: coalesce(n, 0)))::BIGINT AS output_rows,
       unnest([1, 1, 2, 2, scored_in, scored_in]) AS finished_in
FROM totals
