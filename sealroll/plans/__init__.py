"""Whole jobs over a folder of payroll tables.

Every job function takes ``(spark, data_dir)`` plus keyword parameters,
reads the tables it needs from ``data_dir``, writes what it must store
under a fresh run folder in the shared checkpoint location, and returns
its result as a lazy DataFrame.
"""
