"""Score documents with an n-gram language model trained on the corpus itself."""
