"""Reports over the store's tables."""
