"""Structured Streaming jobs that incrementally update tables as files arrive.

Reports are accepted even when more than a year late, so no watermark could safely expire state.
These jobs therefore do not use Spark's state store. Each micro-batch is reduced and merged into
a table idempotently, so replaying a batch after a restart is safe.
"""
