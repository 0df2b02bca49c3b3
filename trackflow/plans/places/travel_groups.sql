-- uses: plausible_fixes, close_encounters
WITH RECURSIVE
links AS (
    SELECT species_a AS species, unnest([individual_a, individual_b]) AS member,
           unnest([individual_b, individual_a]) AS companion
    FROM close_encounters
    WHERE species_a = species_b AND contact_days >= 10
),
reach (species, individual_id, member) AS (
    SELECT DISTINCT species, individual_id, individual_id FROM plausible_fixes
    UNION
    SELECT species, individual_id, companion FROM reach JOIN links USING (species, member)
)
SELECT species, individual_id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.species = r.species AND l.member = r.individual_id)
           AS link_count
FROM reach r
GROUP BY species, individual_id
