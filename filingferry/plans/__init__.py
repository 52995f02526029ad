"""Predefined data lake queries. Each takes ``(spark, lake)`` and returns a DataFrame.

Plans run the operators and jobs on the lake's tables with typical arguments, and also serve as
examples. Any output is written to a new directory under ``spark.checkpoint.dir``. Each module's
``*_sql`` counterpart contains equivalent DuckDB SQL, which the tests use as a reference.
"""
