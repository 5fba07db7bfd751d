"""Writers for published CSV outputs and warehouse tables."""
