"""Jobs that process the weather station network's tables.

A job is a function that takes a SparkSession and a data directory and returns a DataFrame. Jobs
that also write tables accept an ``output_dir``, which defaults to a new directory under the
cluster's shared directory. The ``sql`` directory has plain SQL equivalents of the deterministic jobs.
"""
