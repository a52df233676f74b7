"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions over DataFrames of documents;
``queries`` binds them to the tables of a folder.  Nothing outside this package
imports it.
"""
