"""Spark SQL expression builders. They return SQL strings, so plans with hundreds of columns stay fast to build."""
