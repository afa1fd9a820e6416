"""Transformations over typed DataFrames.

Operators take no paths and maintain no tables. Those that reuse an intermediate result eagerly
materialise it to scratch storage, so calling them can trigger Spark jobs.
"""
