-- uses: usable_feed, corridor_template
SELECT delivery_id, f.species, individual_id, fix_time, location_lat,
       min(c.lat) AS corridor_low, max(c.lat) AS corridor_high
FROM usable_feed f
JOIN corridor_template c
    ON c.species = f.species AND abs(c.day_of_year - dayofyear(f.fix_time)) < 30
GROUP BY delivery_id, f.species, individual_id, fix_time, location_lat
HAVING corridor_low - location_lat > 5 OR location_lat - corridor_high > 5
