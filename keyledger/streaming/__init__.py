"""Structured Streaming forms of the jobs: readStream -> transforms -> sinks.

Every job checkpoints under the shared work folder, writes through a sink
that survives a restart without duplicates (the file sink's commit log, or a
``foreachBatch`` writer that overwrites its own ``batch_id`` folder), and can
be run to the end of the available input with ``trigger(availableNow=True)``.
"""
