"""Structured Streaming jobs.

Each ``follow_*`` function takes streaming DataFrames from any source and a location, and returns
the running query. Calling it again with the same location resumes from the checkpoint. Each
``stream_*`` job backfills one of these queries from the input tables and returns the resulting table.
"""
