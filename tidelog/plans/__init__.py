"""Whole jobs over a folder of tables, one function per job.

Each job takes the session and the folder that holds the Parquet tables
(``<root>/<table>.parquet``) and returns a DataFrame; nothing runs until an
action. SQL constants beside a job state its result (DuckDB dialect) for tests.
"""
