"""Spark jobs, organised into one package per domain.

Each package has a ``queries`` module whose functions take ``(spark, data_dir)`` and run a job on a directory of
Parquet tables, writing any output to a new scratch directory. The package's ``sql`` directory contains the
equivalent queries in plain SQL.
"""
