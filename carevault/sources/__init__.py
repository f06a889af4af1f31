"""Readers for the delivered tables, landed files and audit log lines."""
