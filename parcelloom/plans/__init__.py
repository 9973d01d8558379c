"""Batch jobs, grouped by business area.

Each job takes `(spark, data_dir)` plus keyword options and returns a DataFrame. Jobs that export
or write data also take an `output` directory.
"""
