"""Structured Streaming jobs.

Each ``start_*`` function takes its input streams and a ``job_dir`` for its checkpoint and tables.
Restarting with the same directory resumes the job. With a trigger ``interval`` such as "30 seconds" it runs
until stopped; without one, it processes all available input and exits. No job drops late data.
The accompanying ``(spark, data_dir)`` function runs the job over the input tables and returns its result.
"""
