"""Incremental jobs over files that keep landing.

Each job is a Structured Streaming query over a file source: the checkpoint
records which files were processed, so a restart reads only new files.
Results go to day-partitioned tables replaced a whole day at a time, which
makes a replayed micro-batch harmless.
"""
