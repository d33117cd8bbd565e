"""Operators that turn a text corpus into training data.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a data folder. Nothing else in the library
imports this package.
"""
