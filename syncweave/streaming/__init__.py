"""Structured Streaming jobs of both flows.

Each stream checkpoints its progress, so a stopped query restarted on the same
checkpoint neither loses nor repeats input.  Sinks that are not plain appends
write one folder per micro-batch id with overwrite, so a replayed micro-batch
rewrites its own output instead of adding to it.
"""
