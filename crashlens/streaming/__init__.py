"""Structured Streaming versions of the crash jobs: ingest and running aggregates.

Every job reads arriving extract files with a declared schema, keeps its progress and state in a
checkpoint folder, and writes to a sink that tolerates replays, so a job stopped at any point and
started again with the same folders neither loses nor repeats rows.
"""
