"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents, pages or vectors; ``queries``
has one job per operator over the tables of a corpus folder.
"""
