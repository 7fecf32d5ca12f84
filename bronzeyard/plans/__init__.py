"""Ready-to-run jobs, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds one Parquet table per input and is never modified: jobs that write use their
own copy in the cluster's shared scratch directory. Where a job's result can be expressed in SQL,
a ``*_SQL`` constant next to it holds the equivalent DuckDB query, and the tests compare the two.
"""
