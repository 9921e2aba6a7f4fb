"""Readers and writers: landed tables, provider pages, exports and CSV files."""
