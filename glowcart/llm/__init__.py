"""Preparing text corpora for language-model training.

Each module holds one operator over document, page or vector tables; ``jobs`` applies
them to the tables of a folder.  ``words`` and ``components`` are shared helpers.
"""
