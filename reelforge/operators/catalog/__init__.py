"""Parsing, enrichment, genre association rules and trends for the movie catalog."""
