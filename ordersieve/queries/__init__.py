"""Predefined queries over a folder of input tables.

Each query takes a SparkSession and the input folder (`sf_dir`) and returns a DataFrame. Queries that
write tables use a new shared scratch folder and return the data read back from it. Most queries have
a matching `*_SQL` constant: an independent DuckDB reference implementation used by the tests.
"""
