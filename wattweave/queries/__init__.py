"""Entry points for all jobs and analyses, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the input tables as ``<table>.parquet`` and is read-only: jobs write their output
to a new directory under ``spark.checkpoint.dir``. The ``sql`` directory defines the same results in
plain SQL, as an independent reference implementation that the tests compare against.
"""
