"""Structured Streaming jobs: log ingest, fifteen-minute metrics and anomaly alerts.

Sources are file streams over the log folders. Every sink is exactly-once: a micro-batch
writes its rows under its own ``batch_id`` partition with overwrite, so a batch replayed
after a failure rewrites the same rows instead of adding a copy, and the checkpoint
restarts the query where it stopped.
"""
