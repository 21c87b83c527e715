"""Runnable entry points.

Functions named after a query take ``(spark, data_dir)``: they read the tables of ``data_dir``
(``<name>.parquet``) and return the result DataFrame without running it.  Functions named
``run_*`` are the file-to-file jobs with explicit input and output paths.
"""
