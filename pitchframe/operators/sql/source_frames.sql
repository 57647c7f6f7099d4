-- The frames to curate. Those of the frame table have no line numbers.
SELECT *, 0 AS line_no FROM tracking_frames
