"""Entry points that import files, POST requests and archived batches into an order store."""
