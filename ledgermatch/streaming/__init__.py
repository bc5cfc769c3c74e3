"""Structured Streaming versions of the continuous jobs.

Every job reads its inputs with ``readStream`` and writes through
``foreachBatch`` into Parquet tables, keyed by the micro-batch id or by a key
bucket so that a replayed batch rewrites what it wrote before: with the query's
checkpoint this gives exactly-once output across restarts.

No job uses a watermark to drop state: the result must not lose a row however
late it arrives, so state is kept for the life of the stream (on a cluster, use
the RocksDB state store provider for large state).
"""
