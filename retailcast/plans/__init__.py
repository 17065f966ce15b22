"""Predefined jobs and queries over a directory of tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``output_dir``, which defaults to a new directory in the cluster's shared storage.
"""
