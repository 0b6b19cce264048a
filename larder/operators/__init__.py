"""Reusable DataFrame operators: latest-row selection, data checks, duplicates,
history, graph traversal, sketches and similarity search."""
