"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents; ``jobs`` applies them
to a folder of tables. The operators read ``doc_id`` and ``text`` and treat a
null text as empty.
"""
