"""The legacy warehouse model, with service and status dimensions and no history tracking."""
