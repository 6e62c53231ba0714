"""Batch jobs.

A job takes `(spark, data_dir)`, reads the input tables and returns its result. Jobs that write data
also take an `output` directory, which defaults to a new directory on shared storage. Each job's
logic is a separate DataFrame transformation, so it can be reused with any data source.
"""
