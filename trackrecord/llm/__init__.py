"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames; ``queries`` applies each one to
the ``documents`` (or ``pages``) table of a folder.
"""
