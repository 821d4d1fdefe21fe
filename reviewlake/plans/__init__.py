"""End-to-end jobs: ingest, ranking, reconciliation, word count, exports,
appends and merges, each publishing its outputs and returning DataFrames."""
