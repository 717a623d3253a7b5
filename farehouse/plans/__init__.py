"""Batch jobs for the warehouse.

Each job has a reusable function that takes DataFrames and paths, and an entry point that takes
``(spark, data_dir)``. Entry points that write output take an optional ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
