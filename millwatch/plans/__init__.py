"""Batch jobs. Each takes a session and the folder of input tables, and returns its result.

Jobs that store tables also take ``out_dir``; without it they write to a new folder in the cluster's
shared checkpoint folder. A ``*_sql`` module restates its neighbour's jobs in DuckDB SQL for the tests.
"""
