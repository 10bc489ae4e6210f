"""Preparing text corpora for the training of language models.

Each module holds one operator: a function of a DataFrame and parameters.
"""
