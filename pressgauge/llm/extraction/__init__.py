"""Main content extraction from web pages."""
