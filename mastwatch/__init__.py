"""Telemetry analytics for mobile networks on Apache Spark.

The package is layered, and each layer depends only on those listed above it:

- ``functions``: row-level SQL expressions.
- ``operators``: DataFrame transformations.
- ``sources``: the warehouse, message logs, the model store and external services.
- ``jobs``: batch jobs that read from and write to a warehouse.
- ``streaming``: restartable streaming versions of those jobs.
- ``plans``: ready-to-run entry points that take a SparkSession and a table directory.
"""
