"""Ready-to-run queries and jobs. Each takes a SparkSession and a source and returns a DataFrame.

The source is a ``Warehouse`` or a directory of ``<table>.parquet`` files. Source directories are
read-only: jobs work on a copy in ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Pass the same ``out_dir`` to resume or rerun a job.

The accompanying ``<name>.sql`` files define each query's result in DuckDB SQL; see ``definitions``.
"""
