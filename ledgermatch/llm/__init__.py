"""Preparation of language-model training data: de-duplication, filtering,
fingerprinting, mixing, chat formatting and tokenization of text tables.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies
them with production settings to a folder of tables.
"""
