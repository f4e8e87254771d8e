"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write results also take ``output_dir``. If it is omitted, they write to a temporary
directory that exists for the lifetime of the Spark application.
"""
