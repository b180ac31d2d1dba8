"""Schema discovery and data profiling for raw dumps."""
