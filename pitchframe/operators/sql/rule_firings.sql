-- The rows on which each rule fires, with the first follower that is released.
-- uses: player_entries, event_settings
SELECT s.*, touch.track, touch.pos, touch.frame_id,
       min(follower.pos) FILTER (follower.player_ball_distance >= leaving_distance::FLOAT
                                 AND follower.ball_speed::FLOAT >= min_speed::FLOAT) AS release_pos,
       min(follower.pos) FILTER (follower.player_ball_distance
                                 BETWEEN band_min::FLOAT AND band_max::FLOAT) AS next_touch_pos
FROM event_settings s
JOIN player_entries touch ON touch.player_ball_distance BETWEEN band_min::FLOAT AND band_max::FLOAT
JOIN player_entries follower
  ON follower.track = touch.track
 AND follower.pos - touch.pos BETWEEN 1 AND frame_sequence
 AND follower.pos - touch.pos = follower.frame_id::BIGINT - touch.frame_id
GROUP BY ALL
HAVING release_pos <= coalesce(next_touch_pos, release_pos)
