"""Scalar and aggregate expressions, built as Spark SQL strings.

Each function takes column names or SQL expressions and returns an expression for ``selectExpr``,
``where`` or ``F.expr``. A SQL string reaches the JVM in one Py4J call, whereas ``Column``
operators need several calls per expression node, an overhead that dominates small jobs.
"""
