"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions of DataFrames; ``jobs`` applies
them to the stored tables of a folder.
"""
