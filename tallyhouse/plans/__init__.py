"""Predefined queries over a dataset, which is a directory with one ``<table>.parquet`` per table.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also
write tables, exports or quarantined records take ``output_dir``, which defaults to a new scratch
directory. The input dataset is never modified.

The ``*_SQL`` constants hold the equivalent DuckDB queries. The tests compare the two results.
"""
