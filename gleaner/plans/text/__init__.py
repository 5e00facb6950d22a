"""Word and keyword counts over text."""
