"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame; ``*_into``
variants also publish the tables they change as one committed snapshot."""
