"""Corpus preparation for language-model training.

Each module holds one operator as a plain ``DataFrame -> DataFrame`` function
and, at its end, the named job of ``(spark, root)`` that applies it to the
tables under ``root``.
"""
