"""Ready-made queries. Each takes a session and a data folder and returns a DataFrame.

A data folder holds the tables of `tallyhouse.schemas.TABLES` as `<name>.parquet`. Queries that stand
for a job run it into a new scratch location and return what it stored. The `*_sql` modules state the
same results in DuckDB's SQL, under the query's name in capitals; the tests compare the two.
"""
