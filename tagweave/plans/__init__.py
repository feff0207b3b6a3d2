"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the Parquet tables described in ``inputs``. Queries write any tables or
reports to a new directory under ``spark.checkpoint.dir``; to set the output path, call the
underlying job directly. A ``..._SQL`` constant holds the equivalent DuckDB SQL for its query.
"""
