"""Readers for tables, capture files, URL lists and image directories."""
