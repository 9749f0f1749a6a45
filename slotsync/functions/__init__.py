"""Scalar transformations built as native Spark SQL expressions.

Each function takes and returns SQL expression strings, for use with ``selectExpr``, ``where`` or
``F.expr``. The transformations for a record total hundreds of expression nodes, which the JVM parses
from one string much faster than Python can build them through ``Column`` calls. The results do not
depend on the session's time zone or ANSI mode.
"""
