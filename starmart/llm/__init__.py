"""Operators that prepare a text corpus for training a language model.

Each module implements one DataFrame operator; ``queries`` applies them to the tables in a data directory.
``kernels`` holds the vectorized code that tasks run on bounded batches of rows. Nothing else in starmart depends on
this package.
"""
