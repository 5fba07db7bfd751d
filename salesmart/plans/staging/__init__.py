"""Insert-only loading of the daily exports into the staged tables."""
