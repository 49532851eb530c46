"""Column-level expression helpers.

Most take a column name or SQL expression and return a Column evaluated in the JVM. They are
written in SQL so that building a whole expression takes a single Python-to-JVM call.
``arrow_columns`` and ``json_text`` contain the few helpers that run in Python workers.
"""
