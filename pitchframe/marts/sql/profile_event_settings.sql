-- The named event rules of every profile, with the defaults filled in.
SELECT profile_name, place, replace(lower(trim(r.name)), 'ß', 'ss') AS label,
       greatest(coalesce(r.frame_sequence, 5), 1) AS frame_sequence, coalesce(r.start_distance_min, 0) AS band_min,
       coalesce(r.start_distance_max, closest_frame, 0.2) AS band_max,
       coalesce(r.leaving_distance, 1.5) AS leaving_distance, coalesce(r.min_speed, 0) AS min_speed,
       greatest(coalesce(persist_frames, 1), 1) AS persist_frames
FROM (SELECT *, unnest(event_rules) AS r, generate_subscripts(event_rules, 1) AS place FROM threshold_profiles)
WHERE trim(r.name) <> ''
