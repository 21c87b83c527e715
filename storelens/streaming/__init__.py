"""Structured Streaming versions of the pipelines.

Every streaming job checkpoints its progress and aggregation state in a checkpoint folder, so a
stopped job resumes where it left off.  Sinks are written from ``foreachBatch`` into folders named
by batch id; a batch that is replayed after a failure rewrites its own folder, so output is
exactly-once from the reader's point of view.
"""
