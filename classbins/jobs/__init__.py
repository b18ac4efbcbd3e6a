"""Predefined jobs for machine fleet and lab measurements.

Every job takes a SparkSession and ``sf_dir``, the directory containing the ``<name>.parquet``
tables, and returns a DataFrame. Jobs that write output use a new directory under
``spark.checkpoint.dir``. Input rows are not deduplicated unless a job documents otherwise.

The ``<JOB>_SQL`` constant next to a job is its DuckDB reference query. The tests compare the
results of the two.
"""
