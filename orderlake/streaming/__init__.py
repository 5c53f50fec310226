"""Structured Streaming jobs sharing the batch transforms.

Sinks take every micro-batch once, sources are replayable file streams, and
progress lives in each query's checkpoint, so a stopped query restarts where it
left off without loss or duplication.
"""
