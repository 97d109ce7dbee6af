"""Predefined queries and jobs over a directory of input tables.

Each is a function ``(spark, data_dir) -> DataFrame`` that uses the default configuration. Jobs
that write output also accept ``output_root``, which defaults to a new subdirectory of the shared
directory. For custom configuration or inputs, call the underlying operators and plans directly.
"""
