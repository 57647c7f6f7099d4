"""Reusable DataFrame transformations. None requires a whole match in a single task."""
