"""Operators for preparing text corpora for language-model training.

Each module holds one operator over a table of texts, pages or vectors;
``jobs`` applies them to the tables of a folder. Nothing else in the
library imports this package.
"""
