"""Preparation of text for language-model training: filters, deduplication, formatting and packing.

Operators take and return DataFrames. ``jobs`` applies each to the tables of a folder.
"""
