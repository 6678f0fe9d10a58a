"""Readers and writers for input tables, page files and job results."""
