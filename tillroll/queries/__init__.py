"""Built-in queries. Each takes a session and a directory of input tables, and returns a DataFrame.

Monetary values are returned as doubles. Queries that persist output write to a new directory in
the cluster's shared storage; to choose the path, call the underlying job. The ``.sql`` file of the
same name is an independent DuckDB reference implementation, and the tests compare the two.
"""
