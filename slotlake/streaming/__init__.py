"""Structured Streaming jobs that incrementally update tables as source files arrive.

Telemetry can arrive days late, so these jobs do not use watermarks to drop late data. State is
stored in partitioned tables rather than on executors, and all writes are idempotent, so Spark can
safely replay a micro-batch after a restart.
"""
