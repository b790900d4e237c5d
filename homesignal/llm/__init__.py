"""Corpus preparation for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and further columns) or web pages, and the job that applies it to a folder of
tables.  Nothing else in the library imports this subpackage.
"""
