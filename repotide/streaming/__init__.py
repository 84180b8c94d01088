"""Structured Streaming jobs: checkpointed, restartable, idempotent per micro-batch.

Every job reads landed files with an explicit schema, keeps its running state
in Spark's state store under a checkpoint, and publishes each micro-batch's
output into a folder keyed by batch id, overwritten when a batch is retried,
so replays after a failure never duplicate or mix results.
"""
