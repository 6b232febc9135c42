"""Predefined queries over a directory of input tables, each a function of (spark, data_dir).

Queries never modify the input directory. Those that run a batch or streaming job create its
tables in a new work folder and return the stored output. Each query module has a matching
`*_sql` module with reference queries in plain DuckDB SQL, which the tests compare against.
"""
