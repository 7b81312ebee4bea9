"""Structured Streaming jobs.

Articles arrive days or weeks late and placeholders are dated 1970, so no job uses a watermark and
late rows are never dropped. Each job tracks its progress in a checkpoint directory and writes
micro-batches idempotently, so it can be stopped and restarted at any point.
"""
