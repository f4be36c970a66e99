"""Readers for the exports and records, their cleaning rules, and the CSV sink."""
