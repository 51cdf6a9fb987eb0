"""Operators that turn a corpus of documents into training data.

Each module holds one operator on DataFrames with a ``doc_id`` and a ``text``
column, and the job that applies it to the ``documents`` table of a folder.
"""
