"""Storage layer: Parquet tables with atomic multi-table commits, and JSON exports."""
