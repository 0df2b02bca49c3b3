-- uses: track_steps
SELECT individual_id, fix_time, location_lat AS latitude, location_long AS longitude, species,
       ingest_date,
       round(step_degrees, 6) AS displacement,
       round(step_degrees / (step_micros / 3.6e9), 6) AS speed_deg_per_hour
FROM track_steps
