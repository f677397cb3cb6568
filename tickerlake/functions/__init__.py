"""Column expression builders.

Each takes and returns Spark SQL strings, so the same definition works in ``selectExpr``, ``where``, ``F.expr``
and catalog views, and always runs inside the JVM.
"""
