"""Batch jobs.  Each public job takes ``(spark, folder)``: the folder holding
the input parquet tables.  The DataFrame-level building blocks the jobs use
are public too, so the same logic runs over any DataFrame of the same shape."""
