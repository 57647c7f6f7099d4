"""Cost and completion status reports for curation runs, based on the performance log."""
