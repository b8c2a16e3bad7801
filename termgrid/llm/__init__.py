"""Text-corpus preparation for language-model training.

Each module holds one operator.  Operators take DataFrames and name the
columns that they read, so further columns never clash with their own; the
``run_*`` functions apply them to the tables of a source folder.
"""
