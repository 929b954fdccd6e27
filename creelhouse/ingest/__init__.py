"""Validate downloaded pages and raw records, and publish them as snapshots."""
