"""Predefined jobs that run on a directory of input datasets.

Each job takes a SparkSession and the input directory and returns a DataFrame. Jobs that write
tables accept a ``lake``, defaulting to a new one in the cluster's shared directory. ``sql/`` holds
reference SQL implementations of most jobs, which the tests use to verify their results.
"""
