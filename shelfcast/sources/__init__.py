"""Readers and writers for declared tables, JSON bodies, CSV exports and versioned outputs."""
