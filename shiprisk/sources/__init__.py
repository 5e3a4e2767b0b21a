"""Readers for the raw tables and the CSV feeds."""
