"""Data sources: XML archives, dump line tables, Parquet warehouses and databases."""
