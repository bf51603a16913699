"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job processes the new files in its inbox, checkpoints its progress and stops, so it can run on any
schedule and restart after a failure without losing or duplicating rows. No job sets a watermark, because
records can arrive months late and must not be dropped.
"""
