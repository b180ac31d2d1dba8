"""Graph analytics on post links, user interactions and tag co-occurrence."""
