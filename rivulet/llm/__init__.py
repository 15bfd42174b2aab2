"""Operators for preparing language-model training data, as Spark jobs.

Each module holds one operator with its own general interface and, below it,
the ready-made job that runs it over a folder of ``<table>.parquet`` inputs.
"""
