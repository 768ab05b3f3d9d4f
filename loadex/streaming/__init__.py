"""Structured Streaming jobs. Sinks are written from ``foreachBatch``; each micro-batch
overwrites only its own ``batch_id`` partition of the target, so a batch replayed after
a restart replaces its earlier output instead of adding to it."""
