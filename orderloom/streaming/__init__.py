"""Structured Streaming jobs that keep tables up to date.

An order can change at any age, so these jobs use no watermarks and never drop late rows.
Per-order state is kept in Spark's state store, which is RocksDB unless the session configures
another provider. State that is looked up by time is kept in tables, and each micro-batch reads and
rewrites only the affected partitions.

Each job takes a ``trigger``, the keyword arguments of ``DataStreamWriter.trigger``. By default it
processes all available data and stops; ``{"processingTime": "1 minute"}`` keeps it running.
"""
