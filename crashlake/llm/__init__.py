"""Operators that turn a crawl of documents into training data for language models.

Each module holds one operator on DataFrames and a ``run_*`` function that applies
it to the tables of one data folder.
"""
