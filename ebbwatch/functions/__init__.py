"""Scalar expression builders. Each function takes and returns Spark SQL expression strings.

Tables in this project have about fifty columns. Passing one SQL string per column builds a projection
that wide in milliseconds, whereas `Column` objects require a JVM call for every operator.
Wrap a result in `pyspark.sql.functions.expr` to use it as a `Column`.
"""
