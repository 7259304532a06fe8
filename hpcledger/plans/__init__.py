"""Built-in jobs that run on a directory of input tables. Each job is a function of ``(spark, data_dir)``.

Each subpackage defines the jobs for one subject area in ``queries.py``. The adjacent NAME.sql is the DuckDB
reference query for job NAME; the tests compare their results.
"""
