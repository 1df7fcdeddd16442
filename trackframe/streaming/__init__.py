"""Structured Streaming jobs that keep tables up to date as song files and deliveries arrive.

Each ``start_`` function takes a streaming DataFrame and a target, stores its checkpoint inside the
target, and returns the running query. When restarted on the same target, it resumes from that
checkpoint. No job uses a watermark, so late data is never dropped.
"""
