"""Operators for preparing text, page and vector tables for language-model training.

Nothing else in the library imports this package.  Every operator takes and returns DataFrames;
each module also holds a small function of ``(spark, data_dir)`` that applies its operator to one
of the tables in a data folder with production settings.
"""
