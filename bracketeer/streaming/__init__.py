"""Structured Streaming jobs that keep the clean tables current as records arrive.

Each job reads its feed with a fixed schema, and a ``foreachBatch`` sink merges
every micro-batch into Season-partitioned Parquet tables by key (see
:mod:`bracketeer.sources.upsert`).  Progress lives in the stream's checkpoint,
and because every merge is idempotent, a batch replayed after a stop changes
nothing: stopping and restarting at any point gives the same final tables.
"""
