"""Operators that prepare text corpora, pages and vectors for language-model training.

Every module offers a general operator on DataFrames and a ``*_job(spark, root)`` that
applies it to the tables of a folder. Nothing else in the library depends on this package.
"""
