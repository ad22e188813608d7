"""Batch jobs.

A job takes a session and the folder of input tables and returns its result. Jobs that store
tables also take ``output_dir``; without one they write to the session's scratch folder.
Each ``*_sql`` module states the results of its neighbour in DuckDB SQL, for cross-checking.
"""
