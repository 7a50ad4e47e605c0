"""Structured Streaming versions of the jobs. Each resumes from its checkpoint with exactly-once semantics."""
