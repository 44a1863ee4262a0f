"""Preparation of training text: duplicates, quality, privacy, mixing and token files.

Operators take DataFrames and return DataFrames; ``aeolis.llm.jobs`` holds the
named jobs that apply them to stored tables.
"""
