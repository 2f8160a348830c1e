"""Corpus deduplication: removal of near-duplicate documents and long repeated passages."""
