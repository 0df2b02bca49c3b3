WITH first_lines AS (
    SELECT species, export_id, max(line_text) FILTER (line_no = 1) AS line_text
    FROM export_lines
    JOIN species_catalog USING (species)
    WHERE source_kind = 'csv'
    GROUP BY ALL
),
headers AS (
    SELECT species, export_id, list_transform(string_split(line_text, ','), lambda name:
        CASE name WHEN 'location-lat' THEN 'location_lat'
                  WHEN 'location-long' THEN 'location_long'
                  WHEN 'individual-local-identifier' THEN 'individual_local_identifier'
                  WHEN 'individual-taxon-canonical-name' THEN 'taxon'
                  ELSE name END) AS header
    FROM first_lines
)
SELECT *,
       bool_and(coalesce(list_has_all(header, ['location_lat', 'location_long']), false))
           OVER (PARTITION BY species) AS species_is_usable
FROM headers
