"""Operators for preparing text corpora: tokenised files, sharding, search, filters, mixing and packing."""
