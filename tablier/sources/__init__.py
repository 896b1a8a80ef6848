"""Readers: stored tables, landed report responses, exported sheets, backfill chunks."""
