"""Preparing text for language-model training: cleaning, de-duplication, mixing, packing.

Each module holds one operator with its own interface; ``queries`` applies them to the
stored tables. Nothing else in the library imports this subpackage.
"""
