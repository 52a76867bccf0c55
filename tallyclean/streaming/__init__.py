"""Structured Streaming jobs: continuous feed load, cleaning and quality profiling.

Progress lives in checkpoint folders, so a query stopped and started again neither
repeats nor skips input; sinks are Spark's exactly-once file sink or per-batch outputs
published whole under the batch id.
"""
