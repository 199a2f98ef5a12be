"""Operators for preparing text corpora: cleaning, de-duplication and mixing.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to a folder of tables.
"""
