"""Schemas for the register, and readers and writers for its source formats."""
