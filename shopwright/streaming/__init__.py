"""Structured Streaming jobs that incrementally update tables as files arrive.

Results are deterministic: they do not depend on micro-batch boundaries or on how often a job restarts.
Lateness is therefore evaluated per row rather than with a watermark, which depends on batch boundaries.
"""
