"""Structured Streaming: continuous reports over arriving log files and the incremental star load.

Sources are file folders read with the declared raw schema; sinks are replay-safe: each micro-batch
writes its own ``batch_id`` partition with overwrite, so a replayed batch replaces its rows, and readers
take the newest row per key.  Progress lives in a checkpoint folder, so a restart resumes where it
stopped.
"""
