"""Readers and writers for source tables, databases, stored tables and call-list files."""
