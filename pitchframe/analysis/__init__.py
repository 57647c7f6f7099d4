"""Spatial analysis of the curated table."""
