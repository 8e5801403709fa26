"""Operators that prepare a text corpus for language-model training.

Every module holds one operator: a function that takes DataFrames and its own
parameters, and a query function taking ``(spark, folder)`` that applies it
to the whole ``documents`` table of a folder.
"""
