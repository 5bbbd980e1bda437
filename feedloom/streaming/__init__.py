"""Structured Streaming jobs and their sinks. Each job resumes exactly where it stopped."""
