"""Incremental jobs built on Structured Streaming.

Each job takes streaming DataFrames and an output folder, and is started with `StreamJob.start`.
Spark may replay a micro-batch after a restart, so writes are idempotent: every output is named by
batch ID or keyed by its source event, and nothing is lost or applied twice.
"""
