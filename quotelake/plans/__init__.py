"""Runnable queries and jobs over a folder of input tables.

Every public function here takes ``(spark, tables_dir)`` plus keyword
parameters with reproducible defaults, reads the input tables it needs with
their declared schemas and returns a DataFrame. Jobs that write take their
output folder from the session's checkpoint folder (``spark.checkpoint.dir``)
unless one is passed.
"""
