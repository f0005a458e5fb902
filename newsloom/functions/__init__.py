"""Scalar functions.

Most take and return Spark SQL expression strings, so they can be composed and used in
``selectExpr``, ``where`` and ``spark.sql``. They run in the JVM and do not depend on the session
time zone. Only XML parsing and HTML decoding need Python; those are Arrow UDFs.
"""
