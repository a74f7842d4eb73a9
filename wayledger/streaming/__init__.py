"""Structured Streaming jobs that update tables incrementally.

Each job takes streaming DataFrames (see `sources.feeds.read_stream`) and a `target` directory for
its tables and checkpoint. By default it processes all available data and returns its table; with a
trigger interval in `every`, such as "1 minute", it runs until its query is stopped. When restarted
with the same `target`, it resumes without losing or duplicating rows. Late data is never dropped.
"""
