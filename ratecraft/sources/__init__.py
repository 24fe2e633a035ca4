"""Readers for stored tables, raw export lines and uploaded zip archives."""
