"""Operators for preparing text corpora to train language models on.

Each module holds one operator that takes DataFrames; ``jobs`` applies them to
the tables of a folder.
"""
