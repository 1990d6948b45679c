"""Operators for preparing language-model training data.

Each module holds one operator as a function over DataFrames; ``queries`` applies them to the
``documents``, ``pages`` and ``embeddings`` tables of a folder. Nothing outside this subpackage
imports it.
"""
