"""Structured Streaming jobs over landed files and captures.

Every job reads a file source with a fixed schema, keeps its progress in a
checkpoint folder, and writes with either a file sink or ``foreachBatch``
writes keyed by the batch id (a replayed batch overwrites what it wrote
before), so a stop and restart neither loses nor repeats rows.
"""
