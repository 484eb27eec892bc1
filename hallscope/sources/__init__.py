"""Readers for stored tables and parsers that convert raw inputs to typed rows."""
