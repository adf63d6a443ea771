"""Structured Streaming jobs: incremental trip ingest, running daily statistics, and event routing.

Each job reads newly landed files, keeps its progress in a checkpoint folder,
and can run with ``availableNow`` (process what is present, then stop) so that
a scheduled run after a stop resumes where the last one ended.
"""
