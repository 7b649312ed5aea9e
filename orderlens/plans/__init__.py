"""Runnable jobs: each takes (spark, tables_folder) and returns a DataFrame.

A job reads the landed tables from the folder it is given, applies the
operators and returns the result lazily; the caller decides whether to
collect, show or write it.
"""
