"""Readers of the raw inputs and stored tables, file-tree scans, file writers and staging."""
