"""Prepare language model training data from raw pages, documents and conversations.

Each operator takes DataFrames and returns a DataFrame. ``jobs`` binds the operators to a data
directory. Nothing else in the library depends on this package.
"""
