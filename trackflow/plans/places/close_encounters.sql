-- uses: plausible_fixes
WITH seekers AS (
    SELECT *, floor(epoch(fix_time) / 1800) + unnest([-1, 0, 1]) AS half_hour FROM plausible_fixes
),
contacts AS (
    SELECT a.species AS species_a, a.individual_id AS individual_a,
           b.species AS species_b, b.individual_id AS individual_b,
           least(a.fix_time, b.fix_time) AS contact_time,
           12742 * asin(least(1, list_distance(a.unit, b.unit) / 2)) AS km
    FROM seekers a
    JOIN plausible_fixes b ON a.half_hour = floor(epoch(b.fix_time) / 1800)
    WHERE [a.species, a.individual_id] < [b.species, b.individual_id]
      AND abs(epoch_us(a.fix_time) - epoch_us(b.fix_time)) <= 1800000000
)
SELECT species_a, individual_a, species_b, individual_b, count(*) AS contact_count,
       count(DISTINCT contact_time::DATE) AS contact_days,
       min(contact_time) AS first_contact, max(contact_time) AS last_contact,
       min(km) AS min_distance_km
FROM contacts
WHERE km <= 1
GROUP BY ALL
