"""Structured Streaming loads: patents, yearly counts and assignee counts.

Each job reads a folder of raw Parquet files as a stream, keeps its state in
Spark's state store (one entry per key), and writes the keys changed by each
micro-batch to ``<table>/_changes/batch_id=<n>`` through ``foreachBatch``. A
replayed micro-batch overwrites its own folder, so restarts never duplicate
rows; ``compact`` reads the change log and keeps the newest value per key.
"""

from grantline.streaming.loads import (
    compact,
    stream_company_patent_counts,
    stream_load_patents,
    stream_yearly_counts,
)

__all__ = ["compact", "stream_company_patent_counts", "stream_load_patents", "stream_yearly_counts"]
