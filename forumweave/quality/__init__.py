"""Data quality checks for a dump before loading and for the warehouse afterwards."""
