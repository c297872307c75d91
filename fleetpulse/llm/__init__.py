"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames; ``queries`` applies each one to a
whole ``documents`` table.
"""
