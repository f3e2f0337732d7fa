"""Readers for stored tables, source CSV files and previous exports."""
