"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames of documents; ``jobs`` has the
runnable jobs that read tables from a folder.
"""
