"""Storage layer: versioned Parquet tables, their layout, and shared scratch space."""
