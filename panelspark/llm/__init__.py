"""Operators for preparing language-model training data: search, sharding, filtering, de-duplication, tokens, mixing."""
