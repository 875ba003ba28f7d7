"""Prebuilt jobs. Each takes a SparkSession and a folder of tables, and returns a DataFrame.

The input folder follows the ``orderloom.sources.tables.TableFolder`` layout and is never modified.
Jobs that import or write data use new folders under ``spark.checkpoint.dir``, so they act as dry
runs. ``sql/`` contains independent DuckDB reference queries for many of the results.
"""
