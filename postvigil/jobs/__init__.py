"""Batch jobs that write their results to files.

Each job takes a SparkSession and a data directory, writes to ``output_dir``, and returns its main output read back
from the files. If ``output_dir`` is omitted, each run creates a new directory under ``spark.checkpoint.dir``.
"""
