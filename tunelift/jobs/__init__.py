"""Batch jobs that keep stored outputs up to date. Each is safe to rerun after a failure.

Each job takes its output paths as arguments. It is followed by a ``(spark, data_dir)`` wrapper that
runs it once on the input tables and writes to the paths returned by ``output_path``.
"""
