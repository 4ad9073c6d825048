"""Row-level rules and conversions, built as Spark SQL expression strings.

Pass them to ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``, or embed them in a SQL
statement. A string is sent to the JVM in one call, which keeps wide expressions cheap to plan in
every micro-batch. All expressions are independent of the session time zone.
"""
