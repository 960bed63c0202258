"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Documents require ``doc_id`` and ``text`` columns. Other
columns are read only if an operator explicitly names them, so they cannot cause name collisions.
Nothing else in the library imports this package.
"""
