"""Tokenization, detokenization and storage of token ids for training."""
