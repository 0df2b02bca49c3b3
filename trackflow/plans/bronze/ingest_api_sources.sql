-- uses: fetch_plan
WITH answers AS (
    SELECT p.species, p.study_id, p.individual_id, arg_max(a.payload, a.request_id) AS payload
    FROM fetch_plan p
    JOIN api_responses a
        ON a.study_id = p.study_id AND a.individual_local_identifier = p.individual_id
    WHERE p.outcome = 'fetched' AND NOT p.species_blocked
    GROUP BY ALL
),
texts AS (
    SELECT *, list_filter(regexp_extract_all(payload, '("[^"]*"|[^\r\n])+'),
                          lambda line: trim(line) <> '') AS lines
    FROM answers
),
records AS (
    SELECT species, study_id, individual_id,
           string_split(lines[1], ',') AS header,
           generate_subscripts(lines, 1) - 1 AS record_no,
           unnest(lines) AS line
    FROM texts
),
parsed AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
    ) AS cells
    FROM records
    WHERE record_no > 0
),
typed AS (
    SELECT species, study_id, individual_id AS individual_local_identifier, record_no,
           cells[list_position(header, 'timestamp')] AS time_text,
           try_cast(cells[list_position(header, 'location_lat')] AS DOUBLE) AS location_lat,
           try_cast(cells[list_position(header, 'location_long')] AS DOUBLE) AS location_long,
           cells[list_position(header, 'ground_speed')] AS ground_speed
    FROM parsed
)
SELECT * REPLACE (if(isfinite(location_lat), location_lat, NULL) AS location_lat,
                  if(isfinite(location_long), location_long, NULL) AS location_long)
FROM typed
