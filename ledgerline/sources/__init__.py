"""Readers for the core extracts, the lake and the inbound feed files."""
