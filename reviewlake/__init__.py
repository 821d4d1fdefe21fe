"""reviewlake: batch and streaming analytics over business listings, customer
reviews and plain text, written as composable Spark DataFrame functions.

Layout:
    schemas      fixed record schemas of the raw and stored tables
    functions/   column expressions (tokenizing, JSON validation, report lines)
    operators/   DataFrame -> DataFrame building blocks (ranking, reconciliation, ...)
    sources/     readers and writers (line tables, clustered tables, reports,
                 JSON Lines, sequence files, per-file conversion)
    plans/       end-to-end jobs that read a data folder and publish results
    streaming/   Structured Streaming versions of the ingest and counting jobs
"""

__version__ = "0.1.0"
