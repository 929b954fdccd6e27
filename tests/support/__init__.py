"""Test helpers for building hand-written datasets and comparing results with the reference SQL."""
