"""Models trained on usage and billing data."""
