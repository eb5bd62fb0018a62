"""Readers and writers for the credit tables."""
