"""Operators that prepare text corpora for training language models.

They work on tables of documents, pages and embeddings and need nothing from
the rest of the library but its readers and its scratch folder. Each module
holds one operator; ``jobs`` applies them to whole tables in a folder.
"""
