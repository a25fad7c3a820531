"""Readers: the register tables, download pages and archive files."""
