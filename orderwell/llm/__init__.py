"""Operators that turn a web-scale text corpus into training data.

Each module holds one operator with its general interface; :mod:`jobs` applies
the operators to the corpus tables of a folder.
"""
