"""Structured Streaming jobs that keep warehouse tables up to date.

A posting can arrive months after its posting date and must still be counted, so no watermark is
safe and a state store would grow without bound. State is kept in the tables instead: each
micro-batch writes its own changes, and ``batches.current`` merges them on read. Batch writes are
idempotent, which together with checkpointing gives exactly-once semantics.

Each ``start_*`` function returns the running query. Extra keyword arguments are passed to
``DataStreamWriter.trigger``, for example ``availableNow=True`` or ``processingTime="5 minutes"``.
"""
