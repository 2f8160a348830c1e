"""Detect benchmark contamination in a corpus with exact and approximate passage matching."""
