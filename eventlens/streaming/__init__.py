"""Structured Streaming versions of landing and the reports.

Every query reads the export as a stream of arriving Parquet files with the
declared schema and keeps its progress in a checkpoint folder, so a stopped
query restarts where it left off. Sinks are exactly-once: file sinks commit
through their metadata log, and ``foreachBatch`` sinks overwrite a folder
keyed by the batch id (or by the affected keys), so a replayed batch rewrites
the same data instead of adding to it.
"""
