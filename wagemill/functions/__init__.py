"""Column expressions. All use built-in Spark functions, so no rows are serialized to Python.

Building each expression node requires a JVM call, so large static expressions are cached.
"""
