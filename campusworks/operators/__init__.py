"""Domain-independent DataFrame operators that stay parallel on skewed input."""
