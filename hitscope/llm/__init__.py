"""Operators that prepare text for training language models. Nothing else in the library depends on this package.

Operators read only the columns listed in their docstrings. ``queries`` binds them to a data folder.
"""
