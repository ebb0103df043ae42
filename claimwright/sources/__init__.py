"""Readers for landing tables, JSON messages and delivered files."""
