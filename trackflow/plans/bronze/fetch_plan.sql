WITH requests AS (
    SELECT DISTINCT species, study_id, name AS individual_id
    FROM (SELECT species, study_id, unnest(individuals) AS name FROM study_rosters)
    JOIN species_catalog USING (species)
    WHERE source_kind = 'api' AND name IS NOT NULL
),
settled AS (
    SELECT r.*,
           count(a.request_id) AS attempts,
           arg_max(a.http_status, a.request_id) AS last_status,
           arg_max(a.requested_at, a.request_id) AS last_requested_at
    FROM requests r
    LEFT JOIN api_responses a
        ON a.study_id = r.study_id AND a.individual_local_identifier = r.individual_id
    GROUP BY ALL
)
SELECT *,
       CASE WHEN last_status IS NULL THEN 'unanswered'
            WHEN last_status = 200 THEN 'fetched'
            WHEN last_status = 500 THEN 'skipped'
            ELSE 'refused' END AS outcome,
       bool_or(coalesce(last_status, 200) NOT IN (200, 500)) OVER (PARTITION BY species)
           AS species_blocked
FROM settled
