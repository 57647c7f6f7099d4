-- The first row of the focus player in each window frame.
-- uses: window_entries
SELECT * FROM window_entries
WHERE is_focus
QUALIFY row_number() OVER (PARTITION BY replay_id, frame_index ORDER BY place) = 1
