"""Row-level expressions composed entirely of Spark built-in functions.

These helpers take and return Spark SQL expression strings, for use in `selectExpr`, `where` and
`expr`. A string reaches the JVM in one call, whereas the equivalent `Column` tree takes hundreds.
That overhead would dominate jobs that rebuild their query plan for every micro-batch.
"""
