"""Pipelines that migrate XML archives into a validated warehouse with surrogate keys."""
