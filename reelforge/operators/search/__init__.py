"""Substring, pattern and fuzzy joins between user queries and titles, and the searches built on them."""
