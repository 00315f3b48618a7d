"""Prepare text corpora for language model training.

Each operator takes DataFrames and returns a DataFrame; :mod:`duecall.llm.jobs` applies them to
a directory of Parquet tables. Documents have an integer ``doc_id`` and a string ``text``. Operators
read only the columns they specify, so additional columns can have any name.
"""
