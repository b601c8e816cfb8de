"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames and keeps its own general interface;
:mod:`listingkit.llm.jobs` applies each one to the tables of a folder.
"""
