"""Readers for batch tables, text and JSON files, and streams."""
