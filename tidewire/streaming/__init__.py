"""Structured Streaming jobs: windowed and running counts, boards, de-duplication, publishing.

Every query runs with a checkpoint folder, so progress and state survive restarts; outputs go
to sinks that are exactly-once (the file sink) or idempotent per micro-batch.
"""
