"""Change tracking: delivery upserts, snapshot diffs and vessel version history."""
