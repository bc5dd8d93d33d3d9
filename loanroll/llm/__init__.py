"""Preparation of text corpora for training language models.

Each module holds one operation on a table of documents, vectors or chat
turns. ``queries`` applies them to the tables of a folder.
"""
