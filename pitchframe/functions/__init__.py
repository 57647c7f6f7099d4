"""Row-level expressions composed of Spark built-in functions.

These helpers take and return SQL strings for use in `selectExpr`, `where` or `expr`. This sends a whole
expression to the JVM in one Py4J call, whereas the Column API needs several calls per expression node.
"""
