"""Ready-to-run jobs: each reads the source tables in a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``; optional keyword arguments carry its
parameters, and those left unset are derived from the tables themselves (for a
report, the company with the most stored requests over the whole stored
period), so each job always works over the whole of its input tables.
"""
