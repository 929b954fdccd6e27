"""Row-level transformations as Spark SQL expressions.

The helpers take and return SQL strings for use with ``selectExpr``, ``where`` or ``F.expr``. Each
expression is sent to the JVM in one call, where it is optimised and compiled like any built-in.
"""
