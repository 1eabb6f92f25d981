"""Preparation of training text at scale: deduplication, language and quality scoring, extraction,
nearest neighbours, mixing and tokenisation, each an operator on DataFrames.

``starmart.llm.queries`` applies every operator with production settings to a folder of tables.  Nothing
else in the library imports this subpackage.
"""
