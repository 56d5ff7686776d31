"""Reusable DataFrame operators: joins, deduplication, ranking, graph, sketches, sampling."""
