"""Predictive models for orders, customers and SKUs, each trained only on data before a cutoff."""
