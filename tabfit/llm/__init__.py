"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of documents (or vectors, or
conversations) and the job that applies it to a folder of tables. Operators
take the names of the columns they use and return tables of their own, so
extra input columns never clash with theirs.
"""
