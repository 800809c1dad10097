"""Structured Streaming forms of the continuous jobs.

Each job takes a streaming DataFrame (see :mod:`eventlens.sources.bus`) and
folders for its output and checkpoint, starts the query and returns it.  The
checkpoint holds source progress and operator state, so stopping and
restarting a job neither loses nor repeats output.
"""
