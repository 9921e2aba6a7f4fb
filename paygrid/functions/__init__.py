"""Column expressions: the per-value rules of the domain as native Spark SQL.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so the rules run inside whole-stage code generation on the
executors. Only the string-similarity scorer is a (vectorised) pandas UDF.
"""
