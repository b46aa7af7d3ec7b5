"""Structured Streaming jobs over the request and log tables.

Each job processes all available files, stops, and returns its cumulative result. When restarted
with the same ``output``, it resumes from its checkpoint with exactly-once semantics. Given a
trigger ``interval`` such as ``"1 minute"``, it keeps running instead.
"""
