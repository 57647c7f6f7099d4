-- The default possession thresholds.
SELECT '' AS profile_name, 1.75::FLOAT AS distance_m, 5 AS min_frames
