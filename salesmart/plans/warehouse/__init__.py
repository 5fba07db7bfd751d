"""Star schema publishing, warehouse loading and the end-to-end daily run."""
