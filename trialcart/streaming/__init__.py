"""Structured Streaming versions of the request-driven jobs.

Every stream reads the request log with its declared schema, drops repeated
deliveries with streaming de-duplication on ``request_id`` (no watermark:
nothing is dropped for lateness), and writes through ``foreachBatch`` into
one folder per micro-batch id.  Replaying a batch after a failure rewrites
the same folder with the same rows, so outputs are exactly once across
restarts; progress lives in the query's checkpoint folder.  State that must
outlive a batch (billed ids, per-item stock) is kept by key in runs named for
their batches (``common.KeyedState``), which later batches read back.
"""
