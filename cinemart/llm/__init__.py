"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames and keeps the columns it is given.
``cinemart.llm.queries`` applies each of them to the stored tables.
"""
