"""Structured Streaming versions of the listing jobs.

Each ``start_*`` function wires a streaming DataFrame to its sink and returns
the running ``StreamingQuery``; the caller chooses the trigger. Sinks are
exactly-once: either Spark's file sink, whose commit log lists only committed
files, or a ``foreachBatch`` writer that overwrites one folder per micro-batch
id, so a batch replayed after a failure replaces its own earlier output. All
progress and state live in the checkpoint folder given to each query, so a
stopped query restarts where it left off.
"""
