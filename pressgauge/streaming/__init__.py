"""Structured Streaming jobs that incrementally update stored tables as rows arrive.

Each job processes all available data and returns its table. When rerun with the same ``store_dir``, it resumes
from its checkpoint, so it can be scheduled or restarted after an interruption without losing or duplicating rows.
"""
