"""Batch jobs, one package per subject area.

Every job is a function ``job(spark, data_dir)`` that returns a DataFrame. Jobs that write tables also take
``out_dir``; without it they write to scratch space that lasts until the Spark application ends.
"""
