"""Runnable jobs: each reads the stored tables from a data folder and returns its result.

Every job takes ``(spark, data_dir)`` plus keyword parameters with defaults.
Jobs that store tables write them under a fresh run folder inside the shared
work folder (see :mod:`varforge.session`) and return what they wrote, read back.
"""
