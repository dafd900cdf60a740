"""Tributary: stream, lookup, document-store and change-capture jobs on Spark.

Every job is a plain function from DataFrames to a DataFrame (``operators``,
``functions``) or from a session and a table folder to a DataFrame
(``plans``).  Streaming forms live in ``streaming``; readers and writers of
files, topics and tables live in ``sources``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
