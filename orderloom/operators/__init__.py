"""DataFrame transformations: the import rules and their building blocks."""
