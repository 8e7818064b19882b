"""Operators that prepare text corpora for training language models.

Each module is one operator over a DataFrame of documents (or web pages); ``jobs`` applies them to
the tables of a corpus folder.
"""
