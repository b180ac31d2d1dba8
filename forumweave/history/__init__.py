"""Post history analysis based on the edit log and change feed."""
