"""Jobs and reports on listings data.

A function that takes `(spark, tables)` is a predefined query over a directory containing one
`<name>.parquet` per input table. The `*_sql` modules implement the same queries in plain DuckDB SQL,
which the tests use as a reference implementation.
"""
