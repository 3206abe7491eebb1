"""Preparing text corpora for training language models.

One module per operator; :mod:`opencatalog.llm.jobs` applies them to tables in
a folder.  Nothing outside this subpackage depends on it.
"""
