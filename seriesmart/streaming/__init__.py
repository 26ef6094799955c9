"""Structured Streaming jobs that read from landing folders.

Values can be revised or backfilled years after their reference date, so these jobs set no
watermark. Without one, the state store would grow without bound. Each job therefore keeps its state
in warehouse tables and merges micro-batches idempotently, so replaying a batch is a no-op.
"""
