"""Column expressions shared by the catalog models, reports and jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the expressions run inside whole-stage code generation.
"""
