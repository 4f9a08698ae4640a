"""Spark jobs that read tables from a source directory, apply operators and return a DataFrame.

A job is called as ``job(spark, source)``. Jobs that persist their result take an ``output``
directory, write their own table to it and return the stored table. If ``output`` is omitted, they
use a new scratch directory. Every job is also a subcommand of ``python -m eventwarden``.
"""
