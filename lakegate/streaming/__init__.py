"""Structured Streaming versions of the lake's jobs.

Every stream keeps its progress (and any aggregation state) in a checkpoint
folder, so a restart resumes exactly where it stopped.  Sinks that write
several outputs per micro-batch use ``foreachBatch`` and write each batch into
a folder named by its batch id with overwrite mode: a batch replayed after a
failure replaces its own earlier output instead of adding to it.
"""
