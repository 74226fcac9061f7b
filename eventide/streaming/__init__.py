"""Structured Streaming forms of the jobs.

``ordered`` runs windowed aggregates over a stream delivered in log order
with the per-row watermark of the batch jobs; ``keyed`` holds the
per-key stateful operators built on ``applyInPandasWithState``.
"""
