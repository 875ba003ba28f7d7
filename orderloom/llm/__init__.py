"""Operators that turn a web crawl into training data for language models.

Each module implements one operator, and ``jobs`` applies them to a folder of tables. The rest of
the library does not depend on this subpackage.
"""
