"""Three denormalised campaign data marts that can be queried without joins."""
