"""Whole jobs. Each takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``), writes what it must below the session's shared
checkpoint folder, and returns its result as a lazy DataFrame.

Constants ending in ``_SQL`` state a job's result in SQL over the same input
tables, one view per table; the tests compare each job with its statement.
"""
