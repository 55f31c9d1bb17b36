"""Built-in jobs that run on a folder of input tables.

Every job is a function ``(spark, data_dir) -> DataFrame``. Jobs that write tables also take an
``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding job module.
"""
