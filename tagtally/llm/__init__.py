"""Preparation of text corpora for training language models, as Spark jobs.

Every module holds one operator over a table of documents (or conversations,
or vectors) and the report that applies it to a folder of tables.  Nothing in
the rest of the library imports this package.
"""
