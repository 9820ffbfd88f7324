"""Preparing text corpora for training language models.

Each module holds one operator over tables of documents, vectors or pages, and
the query that applies it to a folder of tables.  A word is a run of characters
other than space and the control characters tab to carriage return.
"""
