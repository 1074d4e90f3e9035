"""Relational operators of the feed, each a DataFrame -> DataFrame function."""
