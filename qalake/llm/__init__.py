"""Preparing text corpora for language-model training: filters, de-duplication, scoring, packing.

Operators take and return DataFrames; `jobs` applies each of them to stored tables with its
production parameters.
"""
