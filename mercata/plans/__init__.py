"""Jobs that read the raw tables from a folder and run one analysis each.

Every job takes ``(spark, folder)`` and returns a lazy DataFrame, except jobs
whose purpose is to store tables, which store them and return a report. A
``<NAME>_SQL`` constant beside a job states the same result as DuckDB SQL over
the raw tables; the test suite compares the two.
"""
