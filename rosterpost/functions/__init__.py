"""Scalar transformations and checks, built as Spark SQL expressions.

Each function takes a SQL string (usually a column name) and returns a SQL string for ``selectExpr``,
``where`` or ``F.expr``. This sends a whole expression to the JVM in one call, whereas building it
from ``Column`` objects would cost several calls per node. No rows are sent to Python workers.
"""
