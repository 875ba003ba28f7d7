"""Data quality checks for issues that import validation silently accepts, and store repairs."""
