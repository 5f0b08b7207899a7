"""Streaming jobs. Each job has its own folder, resumes from it on restart and never drops late data.

Edits to past months must be processed however late they arrive, so no job sets a watermark. State
grows with the number of files or lines seen; on a cluster, use the RocksDB state store.
"""
