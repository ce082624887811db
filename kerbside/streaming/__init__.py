"""Structured Streaming jobs, each of which incrementally updates a stored table and resumes after a restart."""
