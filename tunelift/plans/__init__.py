"""Batch reports.

Each report consists of a DataFrame transformation and a ``(spark, data_dir)`` entry point that runs
it on the input tables. The accompanying SQL file is a simple reference implementation used by the tests.
"""
