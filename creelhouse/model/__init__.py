"""Business entities used by marts and indicators, read from sources or persisted stages."""
