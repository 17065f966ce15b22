"""Column expressions that use only Spark built-in functions.

Several are built from SQL strings, so column names passed to them must be plain identifiers.
"""
