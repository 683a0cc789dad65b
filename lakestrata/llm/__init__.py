"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to the tables of a corpus folder.
"""
