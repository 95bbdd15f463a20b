"""Structured Streaming jobs built on the batch operators.

Every job keeps its progress in a checkpoint folder and writes its results
idempotently (keyed merges or partition overwrites), so a restart or a
replayed micro-batch adds no duplicates.
"""
