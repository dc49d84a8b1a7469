"""Column expressions: the per-value rules of the book format as Spark SQL.

Everything here returns a :class:`pyspark.sql.Column`, so it runs inside the
JVM under whole-stage code generation; no Python runs per row.
"""
