"""Curation jobs that transform raw feeds into the saved, compacted fact table."""
