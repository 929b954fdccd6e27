"""Refresh orchestration: stage selection, execution order and stage outputs."""
