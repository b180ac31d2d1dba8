"""Models trained on warehouse data."""
