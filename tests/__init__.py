"""Test suite for forumweave."""
