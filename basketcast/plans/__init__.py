"""Runnable batch jobs: each reads a data directory, applies operators and returns a DataFrame.

Every job takes ``(spark, data_dir)``. Most also take:

* ``as_of``: the prediction day. Features use only events before this date.
* ``days``: the lookback window in days. Defaults to the full history.
* ``output_dir``: the directory for output tables. Defaults to a new directory under
  ``spark.checkpoint.dir``.

Where a result can be expressed exactly in SQL, the ``<JOB>_SQL`` constant next to the job is a
DuckDB reference query for the default arguments. The tests compare the job's output against it.
"""
