"""Readers and writers for file listings, feeds, metadata documents, exports and the performance log."""
