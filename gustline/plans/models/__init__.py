"""Models fitted to the readings and observations."""
