"""Readers and writers for input tables, landed files and storage zones."""
