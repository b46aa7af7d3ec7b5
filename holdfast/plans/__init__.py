"""Batch jobs and reports.

Each takes ``(spark, data_dir)``, where ``data_dir`` contains the input tables, and returns a
DataFrame. Jobs that write data also take an ``output`` location and publish a new version under it.
If ``output`` is omitted, they use a new location in the cluster's shared directory.
"""
