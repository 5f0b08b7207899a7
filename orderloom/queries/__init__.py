"""Built-in queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A dataset is a read-only snapshot of the shops' files and the load state (see ``sources.dataset``).
Queries that run a job write its tables and reports to a new scratch directory and use
``common.RUN_TIME`` as the timestamp, so repeated runs return the same rows.

The ``sql`` directory has independent DuckDB SQL implementations of many queries, used by the tests.
"""
