"""Readers and writers for input tables, spreadsheets, CSV files and stored tables."""
