"""Structured Streaming versions of the ingest and counting jobs.

Input is a landing folder that receives line-table Parquet files
``(file_name, line_no, value)``; each micro-batch takes new
files up to a size, or ``files_per_batch`` of them.  Outputs are written from ``foreachBatch``
into a partition per batch id with dynamic partition overwrite, so a batch
replayed after a restart replaces its own earlier output instead of adding to
it.  Together with the query checkpoint this gives exactly-once results across
stops and restarts.  Counting jobs keep their running totals in Spark's state
store and write only the keys a batch changed; readers take the latest row of
each key.
"""
