"""Main text extraction from web pages, using a recurrent network to label text blocks."""
