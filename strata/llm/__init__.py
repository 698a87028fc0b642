"""Preparing text corpora for language-model training: operators on documents,
benchmark items and conversations.

Each module holds one operator; :mod:`strata.llm.jobs` applies them to the
tables of a folder. Nothing outside this package imports it.
"""
