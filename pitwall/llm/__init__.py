"""Operators that turn crawled text, pages and vectors into training data."""
