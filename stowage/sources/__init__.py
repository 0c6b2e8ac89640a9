"""Readers: CSV drops, load-dialect CSV and staged part archives."""
