-- uses: export_headers
WITH parsed AS (
    SELECT species, export_id, line_no, header, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
    ) AS cells
    FROM export_lines
    JOIN export_headers USING (species, export_id)
    WHERE species_is_usable AND line_no > 1
),
typed AS (
    SELECT species, export_id, line_no,
           cells[list_position(header, 'individual_local_identifier')]
               AS individual_local_identifier,
           cells[list_position(header, 'timestamp')] AS time_text,
           try_cast(cells[list_position(header, 'location_lat')] AS DOUBLE) AS location_lat,
           try_cast(cells[list_position(header, 'location_long')] AS DOUBLE) AS location_long,
           cells[list_position(header, 'ground_speed')] AS ground_speed,
           cells[list_position(header, 'taxon')] AS taxon
    FROM parsed
)
SELECT * FROM typed WHERE isfinite(location_lat) AND isfinite(location_long)
