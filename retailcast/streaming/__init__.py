"""Structured Streaming jobs that incrementally update tables from files in a landing directory.

No job uses a watermark, so corrections are applied however late they arrive. Each job
checkpoints to its output directory and processes micro-batches idempotently.
"""
