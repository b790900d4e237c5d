"""Structured Streaming versions of the ingest and alert jobs.

Every job checkpoints its progress, writes through idempotent sinks and can be
stopped and restarted without losing or repeating rows.  The helpers run a
stream to completion over the files present (``availableNow``) and return
the resulting table, which is how the batch-equivalence of each job is
checked.
"""
