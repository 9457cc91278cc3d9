"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

They apply the library to the tables in ``sources.tables`` using the record label's default parameters. Queries that
write output use a scratch directory unless given a persistent one.
"""
