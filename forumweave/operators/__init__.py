"""Domain-independent relational operators that handle data skew."""
