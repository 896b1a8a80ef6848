"""Keeping reporting tables current while lines and postings arrive as streams."""
