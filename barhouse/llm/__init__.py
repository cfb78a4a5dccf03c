"""Text corpus preprocessing for language model training.

Operators take DataFrames with the columns listed in their docstrings, usually ``doc_id`` and ``text``.
An operator that adds columns overwrites any with the same name and leaves the rest unchanged.
``queries`` binds each operator to its table. Nothing else in the library imports this package.
"""
