"""Spark SQL expression builders shared by the operators.

Each function takes and returns SQL strings, so expressions compose with f-strings and are passed to Spark through
``selectExpr``, ``where`` or :func:`tieout.functions.sql.named_columns`. Only built-in Spark functions are used, so
no rows are serialized to Python.

SQL strings are used instead of chained ``Column`` calls because the models have hundreds of columns: each ``Column``
call is a round trip to the JVM, while an entire SQL expression needs only one.
"""
