"""Predefined queries and job runners over a folder of landed tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
output to a new folder under ``spark.checkpoint.dir`` and return the stored result; call the job
directly to choose the output folder. The accompanying ``.sql`` files are independent DuckDB
reference implementations that the tests use to cross-check the results.
"""
