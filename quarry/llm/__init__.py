"""Operators that prepare text collections for language-model training.

Each module holds one operator over plain DataFrames; ``queries`` applies them to the
tables of a folder.  Nothing else in the library imports this subpackage.
"""
