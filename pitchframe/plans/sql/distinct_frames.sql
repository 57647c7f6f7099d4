-- Each stored frame once.
SELECT DISTINCT ON (opta_match_id, period, frameidx) * FROM tracking_frames
