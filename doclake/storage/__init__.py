"""Storage layer: warehouse tables, side outputs and shared scratch space."""
