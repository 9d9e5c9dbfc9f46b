"""Reports and jobs.

Each module holds the DataFrame functions of one analysis, the ``run_*`` entry points that
read the tables from a folder (``run_x(spark, data_dir)``), and, where a report's result can
be stated in plain SQL, that SQL as a constant (DuckDB dialect) used by the tests as an
independent check.
"""
