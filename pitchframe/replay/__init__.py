"""Replays of match segments, for validating possession and events against video."""
