-- The analyst's fact table with its narrow types widened.
-- uses: curate_denormalized
SELECT * REPLACE (
    period::INT AS period, player_number::INT AS player_number, game_clock::DOUBLE AS game_clock,
    player_x::DOUBLE AS player_x, player_y::DOUBLE AS player_y, player_z::DOUBLE AS player_z,
    player_speed::DOUBLE AS player_speed, ball_x::DOUBLE AS ball_x, ball_y::DOUBLE AS ball_y,
    ball_z::DOUBLE AS ball_z, ball_speed::DOUBLE AS ball_speed, pitch_length::DOUBLE AS pitch_length,
    pitch_width::DOUBLE AS pitch_width, player_ball_distance::DOUBLE AS player_ball_distance
)
FROM curate_denormalized
