"""End-to-end pipelines, with one package per subject area.

Each package contains some of these modules:

``jobs``     read files or DataFrames and write results to a path
``queries``  query a directory of Parquet tables: ``query(spark, data_dir)``
``stages``   like ``queries``, but return intermediate results for inspection or export
``sql``      equivalent DuckDB SQL queries, used as the reference in tests
"""
