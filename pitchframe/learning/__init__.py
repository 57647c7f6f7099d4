"""Spark ML models trained on tracking data."""
