-- Whether each request can be replayed.
-- uses: window_entries
SELECT replay_id,
       CASE WHEN clock_end < clock_start THEN 'bad_window' WHEN frames IS NULL THEN 'empty'
            WHEN has_focus AND sightings = 0 THEN 'unknown_focus' ELSE 'ok' END AS status,
       coalesce(frames, 0) AS frame_count, coalesce(sightings, 0) AS focus_frames,
       CASE WHEN status = 'unknown_focus' THEN list_sort(list_distinct(names))[:12] END AS available_names
FROM replay_requests
LEFT JOIN (
    SELECT replay_id, has_focus, count(DISTINCT frame_id) AS frames,
           count(DISTINCT frame_id) FILTER (is_focus) AS sightings, list(DISTINCT player_name) AS names
    FROM window_entries
    GROUP BY ALL
) USING (replay_id)
