"""Readers of the application's tables and writers of its outputs."""
