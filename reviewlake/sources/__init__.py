"""Readers and writers: line tables, clustered (bucketed) tables, text reports,
JSON Lines, sequence files and per-file conversion."""
