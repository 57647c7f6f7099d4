-- The standard event rule.
SELECT '' AS profile_name, 1 AS place, 'pass/shot/clearance' AS label, 8 AS frame_sequence,
       0.8::DOUBLE AS band_min, 0.85::DOUBLE AS band_max, 1.5::DOUBLE AS leaving_distance,
       5.2::DOUBLE AS min_speed, 5 AS persist_frames
