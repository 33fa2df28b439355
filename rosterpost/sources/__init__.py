"""Readers for exports and lookup tables, and writers for mailing lists and persisted tables."""
