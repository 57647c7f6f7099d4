-- The lean fact table.
-- uses: curate_denormalized
SELECT * EXCLUDE (fixture, match_date, player_name, player_position) FROM curate_denormalized
