"""Runnable batch jobs. Each takes a SparkSession and an input directory, and returns its result.

Jobs that publish tables also take an ``output_dir`` and write them there in a single commit (see
``tablemates.sources.output``). Each module's ``<module>_sql`` companion defines the expected results in
DuckDB SQL, as an independent reference implementation for the tests.
"""
