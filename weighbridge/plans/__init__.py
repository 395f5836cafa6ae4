"""Batch jobs. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Each job module has a matching ``*_sql`` module with single-node reference queries in DuckDB SQL.
The tests compare the job results against those queries.
"""
