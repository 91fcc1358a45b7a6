"""Structured Streaming versions of ingestion, metrics and profiles.

Each job runs checkpointed queries.  A ``foreachBatch`` sink writes each
micro-batch's output under ``epoch=<batch id>``, replacing what an
interrupted attempt of the same batch left, so a restart from the checkpoint
replays a batch without doubling or losing records; plain appends use
Spark's exactly-once file sink.  Tables that are upserted by key are kept as
append-only versions and read through a view that picks each key's newest
version.
"""
