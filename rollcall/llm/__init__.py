"""Preparation of text corpora for training language models.

Each module holds one operation on a table of documents; ``jobs`` applies them
to a folder of tables.  Every operation names its id and text columns through
arguments and reads only those, so other columns may have any name.
"""
