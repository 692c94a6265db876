"""Structured Streaming jobs: deduplicated message streams, the live dialog, and incremental loads.

Every job checkpoints its progress (and state) in a folder the caller gives,
so it can be stopped and restarted at any point without loss or duplicates.
"""
