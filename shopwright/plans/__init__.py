"""Batch jobs that write tables: the build, event ingestion, SCD Type 2 history and the incremental mart."""
