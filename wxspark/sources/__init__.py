"""Readers: stored tables, station lists, capabilities documents, export files and HTTP fetchers."""
