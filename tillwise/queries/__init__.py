"""Predefined queries on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

See :mod:`tillwise.sources.datasets` for the directory layout. Queries write intermediate output to
shared scratch space. To keep that output, call the job in :mod:`tillwise.jobs` with a path.
"""
