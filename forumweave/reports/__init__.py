"""Warehouse reports on response times, tags, questions and users."""
