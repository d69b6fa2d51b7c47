"""Corpus operations for language-model training data.

Each module holds one operation on a DataFrame and the job that applies it
to a landed table. Nothing else in the library imports this package.
"""
