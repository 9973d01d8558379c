"""Structured Streaming jobs.

Records can arrive days or weeks late and none may be dropped, so these jobs set no watermark.
They keep a few values per key in Spark's state store. On a cluster, use the RocksDB state store,
as configured by `parcelloom.session.build_session`.
"""
