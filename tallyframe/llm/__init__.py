"""Operators that prepare large text corpora for language-model training.

Each module holds one operator over DataFrames with its own general
interface; ``queries`` applies them to the stored ``documents`` and ``pages``
tables with production parameters.
"""
