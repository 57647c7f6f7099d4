-- The possession thresholds of every profile, with the defaults filled in.
SELECT profile_name, coalesce(possession_distance_m, 1.75)::FLOAT AS distance_m,
       coalesce(possession_min_frames, 5) AS min_frames
FROM threshold_profiles
