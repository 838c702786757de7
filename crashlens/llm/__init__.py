"""Operators for preparing text corpora: duplicates, quality, personal data, tokens, packing.

Each module holds one operator over any DataFrame with an id and a text
column; ``queries`` applies them to the tables of a dataset folder.
"""
