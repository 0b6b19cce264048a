"""Structured Streaming jobs over the raw table, the received pages and the attempt log.

Every query keeps its progress (and state) in a checkpoint folder, so it can stop
and restart without losing or repeating input.  Queries run with the
``availableNow`` trigger: they process everything available, then stop.
"""
