"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan only wires tables to operators and jobs. Plans that write data also accept ``output``, a
directory for their tables and checkpoint, which defaults to a new scratch directory. Streaming plans
run their job over all available data in the table. Each plan has a ``.sql`` file of the same name
with the equivalent DuckDB query, and the tests compare the two results.
"""
