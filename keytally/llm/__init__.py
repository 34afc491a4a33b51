"""Operators for preparing language-model training data.

Each module holds one operator over plain DataFrames; ``reports`` applies them to
a folder of standard tables.
"""
