"""Batch jobs. Each takes a session and a source and returns a DataFrame.

Modules named ``*_sql`` hold DuckDB SQL reference implementations of the corresponding jobs,
which the tests compare results against.
"""
