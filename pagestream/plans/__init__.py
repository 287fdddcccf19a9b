"""Named jobs: each reads its tables from a folder and composes operators.

Every job takes ``(spark, data_dir, **params)`` and returns a DataFrame; the
parameter defaults are the ones a deployment uses day to day.
"""
