"""Incremental Structured Streaming jobs over Parquet files in a landing zone.

State is kept in the stored tables, so there is no watermark and late data is never dropped. Spark's checkpoint
tracks which files have been processed. Interrupted batches are replayed, which is safe because every merge in
this package is idempotent.
"""
