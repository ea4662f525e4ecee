"""Operators that prepare large text corpora for language-model training.

Each module holds one operator as functions over DataFrames; ``queries`` applies
them to the standard tables of a zone folder.  Nothing outside this subpackage
imports it.
"""
