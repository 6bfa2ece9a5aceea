"""Structured Streaming jobs over the update feed and the manifest snapshots.

Each job is a ``foreachBatch`` sink (or a stateful operator feeding one) that writes
its per-batch output under ``<state_dir>/<table>/batch_id=N/attempt=<new>``. Batch
ids belong to the checkpoint kept beside them; readers take one committed attempt
per batch id, so a batch replayed after a crash counts once and no write deletes
another's files. No job sets a watermark: a
late event is added to its own month however old it is.
"""
