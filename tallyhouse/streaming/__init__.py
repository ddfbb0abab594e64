"""Streaming jobs that update tables incrementally as files arrive.

Exported rows can be duplicated, out of order and months late, and late rows are never dropped.
No watermark could expire state, so Spark's state store would accumulate every clickstream id on
the executors' disks. State is stored in tables instead: each batch is deduplicated, aggregated by
the same code as a full build, and added to those tables.

Spark checkpoints and atomic table commits together provide exactly-once results, so a stream can
stop at any point and resume without losing or duplicating rows.
"""
