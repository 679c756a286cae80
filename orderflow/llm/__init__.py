"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with its own interface and a thin ``*_job(spark, root)``
that applies it to the tables below ``root``. Nothing else in the library imports them.
"""
