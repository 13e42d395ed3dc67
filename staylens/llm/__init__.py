"""Operators for preparing text corpora: duplicates, fingerprints, filters, archives, tokens, mixtures.

Every operator takes DataFrames and returns DataFrames. Nothing else in the
library imports this package.
"""
